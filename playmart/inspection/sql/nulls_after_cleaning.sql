-- uses: games
UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (download, file_id))) AS '\0' FROM games)
ON COLUMNS(*) INTO NAME column_name VALUE null_count

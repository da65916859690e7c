-- uses: document_games
SELECT *
FROM (SELECT avg((COLUMNS(* EXCLUDE (game_id, source_pos, file_id)) IS NULL)::INT) AS '\0' FROM document_games)
UNPIVOT INCLUDE NULLS (null_share FOR column_name IN (COLUMNS(*)))

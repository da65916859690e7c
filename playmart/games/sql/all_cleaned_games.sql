-- The cleaned games of both downloads; `download` is 'landed' or 'later'.
-- uses: document_games
WITH downloads AS (
    SELECT 'landed' AS download, * FROM raw_games
    UNION ALL BY NAME
    SELECT 'later' AS download, * FROM document_games
), filtered AS (
    SELECT * EXCLUDE (developers, publishers, genres),
           list_filter(COLUMNS('^(developers|publishers|genres)$'), lambda x:
               lower(regexp_replace(x, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
                   NOT IN ('', '[]', 'null', 'n/a', 'none', 'na', 'nan'))
    FROM downloads
), cleaned AS (
    SELECT * REPLACE (
        CASE WHEN name NOT IN ('', '[]', 'null', 'N/A', 'None', 'NaN') THEN name ELSE 'Unknown' END AS name,
        CASE WHEN about_the_game NOT IN ('', '[]', 'null', 'N/A', 'None', 'NaN')
             THEN about_the_game ELSE 'Unknown' END AS about_the_game,
        CASE WHEN notes NOT IN ('', '[]', 'null', 'N/A', 'None', 'NaN') THEN notes ELSE 'Unknown' END AS notes,
        CASE WHEN len(developers) > 0 THEN developers ELSE ['Unknown'] END AS developers,
        CASE WHEN len(publishers) > 0 THEN publishers ELSE ['Unknown'] END AS publishers,
        CASE WHEN len(genres) > 0 THEN genres ELSE ['Unknown'] END AS genres,
        CASE WHEN contains(release_date, '0000') THEN NULL
             WHEN regexp_full_match(release_date, '[A-Za-z]+ \d\d?, \d{4}')
                 THEN try_strptime(release_date, ['%b %d, %Y', '%B %d, %Y'])
             WHEN regexp_full_match(release_date, '\d{4}-\d\d-\d\d') THEN try_strptime(release_date, '%Y-%m-%d')
             WHEN regexp_full_match(release_date, '[A-Za-z]{3} \d{4}') THEN try_strptime(release_date, '%b %Y')
        END::DATE AS release_date,
        nullif(metacritic_score, 0) AS metacritic_score,
        nullif(user_score, 0) AS user_score)
    FROM filtered
)
SELECT *, developers[1] AS developer_name, publishers[1] AS publisher_name FROM cleaned

-- The games of each download with their surrogate keys, their discount as a fraction, and their score.
-- uses: all_cleaned_games, top_scores
WITH firsts AS (
    SELECT *,
           min([source_pos, game_id]) OVER (PARTITION BY download, developer_name) AS developer_seen,
           min([source_pos, game_id]) OVER (PARTITION BY download, publisher_name) AS publisher_seen,
           min(CASE WHEN release_date IS NOT NULL THEN [source_pos, game_id] END)
               OVER (PARTITION BY download, release_date) AS date_seen
    FROM all_cleaned_games
)
SELECT * REPLACE (discount * 0.01::DOUBLE AS discount),
       dense_rank() OVER (PARTITION BY download ORDER BY developer_seen) AS developer_id,
       dense_rank() OVER (PARTITION BY download ORDER BY publisher_seen) AS publisher_id,
       CASE WHEN release_date IS NOT NULL
            THEN dense_rank() OVER (PARTITION BY download ORDER BY date_seen NULLS LAST) END AS date_id
FROM firsts LEFT JOIN top_scores USING (download, game_id)

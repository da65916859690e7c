-- The achievement fact of each download.
-- uses: all_cleaned_games, scored_answers
SELECT download, game_id, coalesce(avg_ach_pct, 0) AS avg_ach_pct
FROM (SELECT * FROM all_cleaned_games
      QUALIFY row_number() OVER (PARTITION BY download ORDER BY peak_ccu DESC NULLS LAST, game_id) <= 500)
LEFT JOIN (SELECT * FROM scored_answers WHERE recency = 1) USING (game_id)
WHERE status IS DISTINCT FROM 429

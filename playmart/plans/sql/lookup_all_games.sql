-- uses: scored_answers
SELECT game_id, 'https://stats.example.invalid/achievements?gameid=' || game_id AS url, status, body,
       CASE WHEN response_id IS NULL THEN 'no answer' ELSE error END AS error
FROM raw_games LEFT JOIN (SELECT * FROM scored_answers WHERE recency = 1) USING (game_id)

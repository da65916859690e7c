-- uses: readings
WITH gaps AS (
    SELECT *, observed_at > lag(observed_at) OVER (PARTITION BY game_id
               ORDER BY observed_at) + INTERVAL 6 HOURS AS after_gap
    FROM readings WHERE player_count >= 100
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY game_id ORDER BY observed_at) AS period_no FROM gaps
)
SELECT game_id, min(observed_at) AS period_start, max(observed_at) AS period_end, count(*) AS reading_count,
       max(player_count) AS peak_players
FROM numbered GROUP BY game_id, period_no

-- Each valid reading once, with its UTC date.
SELECT DISTINCT *, (observed_at AT TIME ZONE 'UTC')::DATE AS stat_date FROM player_counts WHERE player_count >= 0

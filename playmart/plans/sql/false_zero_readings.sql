-- uses: readings
SELECT reading_id, game_id, observed_at,
       lag(player_count) OVER polls AS players_before, lead(player_count) OVER polls AS players_after
FROM readings WINDOW polls AS (PARTITION BY game_id ORDER BY observed_at, reading_id)
QUALIFY player_count = 0 AND players_before >= 20 AND players_after >= 20

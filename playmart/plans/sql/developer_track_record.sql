-- uses: games
SELECT game_id, developer_name, row_number() OVER releases AS release_no,
       (release_date - lag(release_date) OVER releases)::INT AS days_since_previous,
       max(peak_ccu) OVER (releases ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_earlier_peak,
       coalesce(peak_ccu > best_earlier_peak, false) AS is_new_best
FROM games WHERE release_date IS NOT NULL AND developer_name <> 'Unknown'
WINDOW releases AS (PARTITION BY developer_name ORDER BY release_date, game_id)

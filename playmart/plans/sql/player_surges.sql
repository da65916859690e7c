-- uses: daily_peaks
SELECT game_id, stat_date, peak_players, median(peak_players::DOUBLE) OVER week_before AS baseline,
       (count(*) OVER week_before)::INT AS baseline_days
FROM daily_peaks
WINDOW week_before AS (PARTITION BY game_id ORDER BY stat_date
                       RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY baseline_days >= 4 AND peak_players >= 20 AND peak_players >= 3 * baseline

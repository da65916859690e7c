SELECT CASE WHEN price IS NULL OR price < 0 THEN 'unknown' WHEN price = 0 THEN 'free' WHEN price < 5 THEN 'under_5'
            WHEN price < 10 THEN 'under_10' WHEN price < 20 THEN 'under_20' WHEN price < 40 THEN 'under_40'
            ELSE 'from_40' END AS price_band,
       count(*) AS game_count, sum(peak_ccu)::BIGINT AS total_peak_ccu,
       quantile_cont(peak_ccu::DOUBLE, 0.5) AS median_peak_ccu, quantile_cont(peak_ccu::DOUBLE, 0.9) AS p90_peak_ccu,
       avg(average_playtime_forever) AS avg_playtime
FROM raw_games GROUP BY 1

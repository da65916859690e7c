-- uses: readings, effective_updates
WITH marked AS (
    SELECT *, coalesce(NOT delisted AND discount > 0, false) AS on_sale, lead(changed_at) OVER history AS next_change,
           count(*) FILTER (NOT on_sale) OVER history AS breaks
    FROM effective_updates WINDOW history AS (PARTITION BY game_id ORDER BY changed_at)
), sales AS (
    SELECT game_id, min(changed_at) AS sale_start, last(next_change ORDER BY changed_at) AS sale_end,
           max(discount) AS max_discount
    FROM marked WHERE on_sale GROUP BY game_id, breaks
)
SELECT game_id, sale_start, sale_end, max_discount,
       avg(player_count) FILTER (observed_at >= sale_start - INTERVAL 168 HOURS
           AND observed_at < sale_start) AS avg_before,
       avg(player_count) FILTER (observed_at >= sale_start AND coalesce(observed_at < sale_end, true)) AS avg_during,
       avg_during / nullif(avg_before, 0) AS uplift
FROM sales LEFT JOIN readings USING (game_id)
GROUP BY game_id, sale_start, sale_end, max_discount

-- uses: effective_updates
WITH spans AS (
    SELECT *, coalesce(lead(changed_at) OVER (PARTITION BY game_id ORDER BY changed_at),
               max(changed_at) OVER ()) AS until,
           (epoch_us(until) - epoch_us(changed_at)) / 3.6e9 AS hours
    FROM effective_updates
)
SELECT game_id, sum(hours) AS listed_hours,
       sum(hours * price * (100 - coalesce(discount, 0)) / 100) / nullif(sum(hours), 0) AS avg_paid_price,
       sum(if(discount > 0, hours, 0)) / nullif(sum(hours), 0) AS sale_share
FROM spans WHERE NOT delisted AND price IS NOT NULL GROUP BY game_id

-- uses: games
WITH publishers AS (
    SELECT publisher_name, count(*) AS game_count, count(DISTINCT developer_name) AS developer_count,
           coalesce(sum(peak_ccu), 0)::BIGINT AS total_peak_ccu
    FROM games GROUP BY publisher_name
)
SELECT publisher_name, row_number() OVER ranking AS rank_no, game_count, developer_count, total_peak_ccu,
       total_peak_ccu / nullif(sum(total_peak_ccu) OVER (), 0) AS player_share,
       sum(total_peak_ccu) OVER ranking / nullif(sum(total_peak_ccu) OVER (), 0) AS running_share
FROM publishers WINDOW ranking AS (ORDER BY total_peak_ccu DESC, publisher_name)

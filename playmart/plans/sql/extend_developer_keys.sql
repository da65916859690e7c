-- uses: dim_developers, later_games
SELECT row_number() OVER (ORDER BY developer_id NULLS LAST, min(source_pos)) AS developer_id, developer_name,
       developer_id IS NULL AS is_new, count(game_id) AS game_count
FROM dim_developers FULL JOIN later_games USING (developer_name)
GROUP BY developer_id, developer_name

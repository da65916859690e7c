-- uses: later_games, dim_publishers
SELECT game_id, publisher_name, publisher_id FROM later_games LEFT JOIN dim_publishers USING (publisher_name)

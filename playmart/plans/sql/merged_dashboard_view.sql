-- uses: typed_staged, merge_exports
WITH kept AS (
    SELECT table_name, key[1] AS id, wholes, texts
    FROM typed_staged JOIN merge_exports USING (table_name, record_id) WHERE outcome = 'kept'
)
SELECT game.texts['name'] AS game_name, developer.texts['developer_name'] AS developer_name,
       publisher.texts['publisher_name'] AS publisher_name, released.texts['release_date']::DATE AS release_date,
       released.wholes['release_year']::INT AS release_year, released.wholes['release_month']::INT AS release_month,
       released.wholes['release_day']::INT AS release_day,
       string_agg(DISTINCT genre.texts['genre_name'], ', ' ORDER BY genre.texts['genre_name']) AS genres,
       fact.texts['price']::DOUBLE AS price, fact.wholes['achievements']::INT AS achievements,
       fact.wholes['peak_ccu']::INT AS peak_ccu,
       fact.wholes['average_playtime_forever']::INT AS average_playtime_forever,
       fact.texts['discount']::DOUBLE AS discount, score.texts['avg_ach_pct']::DOUBLE AS avg_ach_pct
FROM (FROM kept WHERE table_name = 'fact_game_statistics') AS fact
JOIN (FROM kept WHERE table_name = 'dim_games') AS game ON game.id = fact.id
JOIN (FROM kept WHERE table_name = 'dim_developers') AS developer ON developer.id = fact.wholes['developer_id']
JOIN (FROM kept WHERE table_name = 'dim_publishers') AS publisher ON publisher.id = fact.wholes['publisher_id']
JOIN (FROM kept WHERE table_name = 'dim_date') AS released ON released.id = fact.wholes['date_id']
LEFT JOIN (FROM kept WHERE table_name = 'fact_achievements') AS score ON score.id = fact.id
LEFT JOIN (FROM kept WHERE table_name = 'bridge_game_genres') AS link ON link.id = fact.id
LEFT JOIN (FROM kept WHERE table_name = 'dim_genres') AS genre ON genre.id = link.wholes['genre_id']
GROUP BY ALL

-- uses: game_genres
WITH RECURSIVE common AS (
    SELECT game_id, genre_name, price FROM game_genres WHERE genre_name <> 'Unknown'
    QUALIFY count(*) OVER (PARTITION BY genre_name) >= 5
), subsets AS (
    SELECT game_id, price, [genre_name] AS members FROM common
    UNION ALL
    SELECT game_id, subsets.price, list_append(members, genre_name)
    FROM subsets JOIN common USING (game_id) WHERE genre_name > members[-1]
)
SELECT array_to_string(members, '|') AS genre_set, len(members)::INT AS set_size, count(*) AS game_count,
       avg(price) AS avg_price
FROM subsets GROUP BY members
HAVING count(*) >= 5 AND count(*) * 200 >= (SELECT count(*) FROM raw_games)

-- uses: games, later_games
SELECT * REPLACE (if(change_type = 'changed', changed_columns, NULL) AS changed_columns)
FROM (
    SELECT game_id,
           CASE WHEN a.download IS NULL THEN 'added' WHEN b.download IS NULL THEN 'removed'
               ELSE 'changed' END AS change_type,
           concat_ws(',',
               if(a.name <> b.name, 'name', NULL),
               if(a.developer_name <> b.developer_name, 'developer_name', NULL),
               if(a.publisher_name <> b.publisher_name, 'publisher_name', NULL),
               if(a.release_date IS DISTINCT FROM b.release_date, 'release_date', NULL),
               if(list_has_all(a.genres, b.genres) AND list_has_all(b.genres, a.genres), NULL, 'genres'),
               if(a.price IS DISTINCT FROM b.price, 'price', NULL),
               if(a.discount IS DISTINCT FROM b.discount, 'discount', NULL),
               if(a.peak_ccu IS DISTINCT FROM b.peak_ccu, 'peak_ccu', NULL)) AS changed_columns,
           a.price AS old_price, b.price AS new_price
    FROM games AS a FULL JOIN later_games AS b USING (game_id)
)
WHERE change_type <> 'changed' OR changed_columns <> ''

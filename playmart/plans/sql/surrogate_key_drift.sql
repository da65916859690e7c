-- uses: keyed_genres
WITH members AS (
    SELECT download, unnest(['developer_id', 'publisher_id', 'date_id', 'genre_id']) AS key_name,
           unnest([developer_name, publisher_name, release_date::VARCHAR, genre_name]) AS member,
           unnest([developer_id, publisher_id, date_id, genre_id]) AS id
    FROM keyed_genres
), paired AS (
    SELECT key_name, max(id) FILTER (download = 'landed') AS old_id, max(id) FILTER (download = 'later') AS new_id
    FROM members WHERE id IS NOT NULL GROUP BY key_name, member
)
SELECT key_name, count(*) FILTER (old_id = new_id) AS kept_count,
       count(*) FILTER (old_id <> new_id) AS renumbered_count,
       count(new_id) FILTER (old_id IS NULL) AS added_count, count(old_id) FILTER (new_id IS NULL) AS dropped_count
FROM (SELECT unnest(['developer_id', 'publisher_id', 'date_id', 'genre_id']) AS key_name)
LEFT JOIN paired USING (key_name) GROUP BY key_name

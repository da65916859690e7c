-- uses: typed_staged
SELECT record_id, export_no, wholes['game_id'] AS game_id, wholes['developer_id'] AS developer_id,
       wholes['publisher_id'] AS publisher_id, wholes['date_id'] AS date_id, texts['price']::DOUBLE AS price,
       wholes['achievements']::INT AS achievements, wholes['peak_ccu']::INT AS peak_ccu,
       wholes['average_playtime_forever']::INT AS average_playtime_forever, texts['discount']::DOUBLE AS discount
FROM typed_staged WHERE table_name = 'fact_game_statistics' AND NOT malformed

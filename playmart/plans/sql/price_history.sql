-- uses: effective_updates
WITH starts AS (
    SELECT * FROM effective_updates
    WINDOW history AS (PARTITION BY game_id ORDER BY changed_at)
    QUALIFY delisted IS DISTINCT FROM lag(delisted) OVER history OR price IS DISTINCT FROM lag(price) OVER history
         OR discount IS DISTINCT FROM lag(discount) OVER history
)
SELECT game_id, row_number() OVER history AS version_no, changed_at AS valid_from,
       lead(changed_at) OVER history AS valid_to, delisted, price, discount
FROM starts WINDOW history AS (PARTITION BY game_id ORDER BY changed_at)

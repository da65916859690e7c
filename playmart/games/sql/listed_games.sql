-- Each game's state after all updates, unless that is delisted.
-- uses: game_states
SELECT * FROM game_states
QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
    AND NOT delisted

-- uses: lists_before_and_after
SELECT game_id, list_name, len(raw)::INT AS raw_length, array_to_string(cleaned, '|') AS cleaned
FROM lists_before_and_after AS lists WHERE raw IS DISTINCT FROM lists.cleaned

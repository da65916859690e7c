-- Every mention of a company, with its place in the download.
-- uses: games
SELECT game_id, unnest(developers || publishers) AS company_name,
       [source_pos, game_id, generate_subscripts(developers || publishers, 1)] AS place
FROM games

-- uses: enrich_top_games
SELECT * FROM enrich_top_games

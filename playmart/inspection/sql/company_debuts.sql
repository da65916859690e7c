-- uses: company_credits
SELECT company_name, first(game_id ORDER BY place) AS first_game_id, count(*) AS credit_count
FROM company_credits GROUP BY company_name

-- uses: company_credits
SELECT row_number() OVER (ORDER BY min(place)) AS company_id, company_name FROM company_credits GROUP BY company_name

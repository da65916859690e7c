-- The landed catalogue, cleaned.
-- uses: all_cleaned_games
SELECT * FROM all_cleaned_games WHERE download = 'landed'

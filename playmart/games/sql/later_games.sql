-- The games of the catalogue documents, cleaned.
-- uses: all_cleaned_games
SELECT * FROM all_cleaned_games WHERE download = 'later'

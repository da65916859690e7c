-- uses: genre_rows
SELECT * EXCLUDE (download) FROM genre_rows WHERE download = 'landed'

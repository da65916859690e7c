-- uses: keyed_games
SELECT DISTINCT date_id, release_date, year(release_date)::INT AS release_year,
       month(release_date)::INT AS release_month, day(release_date)::INT AS release_day
FROM keyed_games WHERE download = 'landed' AND release_date IS NOT NULL

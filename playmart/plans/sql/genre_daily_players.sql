-- uses: game_genres, daily_peaks
WITH known AS (
    SELECT * FROM daily_peaks SEMI JOIN raw_games USING (game_id)
), valued AS (
    SELECT days.stat_date, game_id, arg_max(peak_players, known.stat_date) AS players,
           max(known.stat_date) < days.stat_date AS carried
    FROM (SELECT DISTINCT stat_date FROM known) AS days JOIN known ON known.stat_date <= days.stat_date
    GROUP BY days.stat_date, game_id
)
SELECT stat_date, genre_name, count(*) AS game_count, count(*) FILTER (carried) AS carried_count,
       sum(players)::BIGINT AS total_players
FROM valued JOIN game_genres USING (game_id) GROUP BY ALL

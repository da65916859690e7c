-- uses: readings
WITH weeks AS (
    SELECT game_id, date_trunc('week', stat_date)::DATE AS week_start,
           max(player_count) AS peak FROM readings GROUP BY ALL
)
SELECT this.week_start,
       row_number() OVER (PARTITION BY this.week_start ORDER BY this.peak / previous.peak DESC,
           this.game_id)::INT AS rank_no,
       this.game_id, this.peak AS peak_players, previous.peak AS previous_peak,
       this.peak / previous.peak AS growth_ratio
FROM weeks AS this JOIN weeks AS previous ON previous.game_id = this.game_id
    AND previous.week_start = this.week_start - 7
WHERE previous.peak >= 10 QUALIFY rank_no <= 20

-- uses: games
WITH RECURSIVE credits AS (
    SELECT DISTINCT * FROM (SELECT game_id, unnest(developers || publishers) AS company_name FROM games)
    WHERE company_name <> 'Unknown'
), links AS (
    SELECT DISTINCT a.company_name AS source, b.company_name AS target FROM credits AS a
               JOIN credits AS b USING (game_id)
), labels(company_name, group_name) USING KEY (company_name) AS (
    SELECT DISTINCT company_name, company_name FROM credits
    UNION ALL
    SELECT target, min(labels.group_name)
    FROM labels JOIN links ON source = labels.company_name
    JOIN recurring.labels AS known ON known.company_name = target AND labels.group_name < known.group_name
    GROUP BY target
), sizes AS (
    SELECT group_name, count(DISTINCT company_name) AS group_size, count(DISTINCT game_id) AS group_games
    FROM labels JOIN credits USING (company_name) GROUP BY group_name
)
SELECT company_name, group_name, group_size, group_games FROM labels JOIN sizes USING (group_name)

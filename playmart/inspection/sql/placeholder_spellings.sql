-- uses: lists_before_and_after
SELECT list_name, element, count(*) AS element_count
FROM (SELECT *, unnest(raw) AS element FROM lists_before_and_after)
WHERE element IS NULL OR NOT list_contains(cleaned, element)
GROUP BY ALL

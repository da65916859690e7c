-- uses: scored_answers, exact_means
SELECT response_id, mean_pct, avg_ach_pct FROM exact_means JOIN scored_answers USING (response_id)
WHERE avg_ach_pct <> mean_pct

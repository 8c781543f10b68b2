-- Pearson correlations over each pair's complete rows.
-- uses: clean_columns
SELECT cohort, a.column_name AS column_a, b.column_name AS column_b, count(a.number + b.number) AS n_pairs,
       if(isfinite(corr(a.number, b.number)), corr(a.number, b.number), NULL) AS correlation
FROM clean_columns a JOIN clean_columns b USING (cohort, record_id)
WHERE a.field_no <= b.field_no AND NOT a.is_text AND NOT b.is_text
GROUP BY cohort, column_a, column_b

-- The fields with gaps, worst first.
-- uses: clean_cells
SELECT cohort, field_name, count(*) - count(number) - count(text) AS n_missing,
       100 * n_missing / count(*) AS missing_percent,
       row_number() OVER (PARTITION BY cohort ORDER BY n_missing DESC, field_no)::INT AS missing_rank
FROM clean_cells GROUP BY cohort, field_name, field_no HAVING n_missing > 0

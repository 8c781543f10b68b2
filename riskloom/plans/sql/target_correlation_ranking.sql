-- Number fields by the strength of their correlation with the target.
-- uses: clean_cells
SELECT cohort, field_name, count(number) AS n_pairs,
       if(isfinite(corr(number, target)), corr(number, target), NULL) AS correlation,
       row_number() OVER (PARTITION BY cohort ORDER BY round(abs(correlation), 9) DESC NULLS LAST, field_no)::INT
           AS strength_rank
FROM clean_cells WHERE NOT is_text GROUP BY cohort, field_name, field_no

-- Declared and observed categories side by side.
-- uses: raw_cells
WITH observed AS (
    SELECT cohort, field_name, category, count(*) AS n
    FROM raw_cells WHERE kind = 'categorical' AND category IS NOT NULL GROUP BY ALL
), declared AS (
    SELECT DISTINCT cohort, field_name, true AS is_declared,
           coalesce(regexp_replace(try_cast(choice.raw_value AS DOUBLE)::VARCHAR, '\.0$', ''),
               choice.raw_value) AS category
    FROM (SELECT cohort, field_name, unnest(categories) AS choice FROM field_specs WHERE kind = 'categorical')
    WHERE choice.raw_value IS NOT NULL
)
SELECT cohort, field_name, category, coalesce(n, 0) AS n_rows,
       CASE WHEN n IS NULL THEN 'never_seen' WHEN is_declared THEN 'ok' ELSE 'undeclared' END AS status
FROM observed FULL JOIN declared USING (cohort, field_name, category)

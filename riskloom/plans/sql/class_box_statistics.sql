-- Box plots per numeric field and class.
-- uses: clean_cells
WITH measured AS (
    FROM clean_cells WHERE kind = 'numeric' AND number IS NOT NULL
), boxes AS (
    SELECT cohort, field_name, target, quantile_cont(number, 0.25) AS q1, quantile_cont(number, 0.5) AS median,
           quantile_cont(number, 0.75) AS q3, q1 - 1.5 * (q3 - q1) - 1e-9 AS low, q3 + 1.5 * (q3 - q1) + 1e-9 AS high
    FROM measured GROUP BY cohort, field_name, target
)
SELECT cohort, field_name, target, count(*) AS n_rows, q1, median, q3,
       least(q1, min(number) FILTER (number BETWEEN low AND high)) AS whisker_low,
       greatest(q3, max(number) FILTER (number BETWEEN low AND high)) AS whisker_high,
       count(*) FILTER (number < low) AS n_outliers_low, count(*) FILTER (number > high) AS n_outliers_high
FROM measured JOIN boxes USING (cohort, field_name, target)
GROUP BY cohort, field_name, target, q1, median, q3

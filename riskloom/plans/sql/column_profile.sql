-- Counts, moments, quartiles and the most frequent text of every column.
-- uses: clean_columns
WITH frequent AS (
    SELECT cohort, column_name, text AS top_value, count(*) AS top_count
    FROM clean_columns WHERE text IS NOT NULL GROUP BY cohort, column_name, text
    QUALIFY row_number() OVER (PARTITION BY cohort, column_name ORDER BY count(*) DESC, text) = 1
), figures AS (
    SELECT cohort, column_name, if(is_text, 'text', 'number') AS data_type, count(number) + count(text) AS n_present,
           count(*) - n_present AS n_missing, count(DISTINCT number) + count(DISTINCT text) AS n_distinct,
           avg(number) AS mean_value, stddev_samp(number) AS sd_value, min(number) AS min_value,
           quantile_cont(number, 0.25) AS q1, quantile_cont(number, 0.5) AS median,
           quantile_cont(number, 0.75) AS q3, max(number) AS max_value
    FROM clean_columns GROUP BY cohort, column_name, is_text
)
SELECT * FROM figures LEFT JOIN frequent USING (cohort, column_name)

-- Fill values, bounds and categories of every field under every preparation variant.
-- uses: clean_cells, stratified_split
WITH variants AS (
    SELECT cohort, field_name, kind,
           unnest(['standard', 'no_clipping', 'no_derived', 'mean_fill', 'keep_missing', 'leaky']) AS variant
    FROM field_specs
), seen AS (
    SELECT variant, cohort, field_name, number, text, category
    FROM clean_cells JOIN stratified_split USING (cohort, record_id) JOIN variants USING (cohort, field_name)
    WHERE split = 'train' OR variant = 'leaky'
), fills AS (
    SELECT variant, cohort, field_name, kind, CASE variant
        WHEN 'keep_missing' THEN NULL WHEN 'mean_fill' THEN coalesce(avg(number), 0)
        ELSE coalesce(quantile_cont(number, 0.5), 0) END AS fill
    FROM variants LEFT JOIN seen USING (variant, cohort, field_name) GROUP BY variant, cohort, field_name, kind
), bounds AS (
    SELECT variant, cohort, field_name, kind, fill, count(seen.variant) - count(number) - count(text) AS n_missing,
           quantile_cont(coalesce(number, fill), 0.25) AS q1, quantile_cont(coalesce(number, fill), 0.75) AS q3
    FROM fills LEFT JOIN seen USING (variant, cohort, field_name) GROUP BY variant, cohort, field_name, kind, fill
), choices AS (
    SELECT variant, cohort, field_name, list(category ORDER BY number, text) AS categories,
           first(category ORDER BY n DESC, number, text) AS mode_value
    FROM (SELECT *, count(*) AS n FROM seen WHERE category IS NOT NULL GROUP BY ALL)
    SEMI JOIN (FROM variants WHERE kind = 'categorical') USING (variant, cohort, field_name)
    GROUP BY variant, cohort, field_name
)
SELECT *, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound
FROM bounds LEFT JOIN choices USING (variant, cohort, field_name)

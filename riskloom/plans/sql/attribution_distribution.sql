-- The spread of each feature's contribution over all logged inputs.
-- uses: served_features
SELECT cohort, feature, count(*) AS n_rows, count(*) FILTER (contribution > 1e-12) AS n_increasing,
       min(contribution) AS min_value, quantile_cont(contribution, 0.25) AS q1,
       quantile_cont(contribution, 0.5) AS median,
       quantile_cont(contribution, 0.75) AS q3, max(contribution) AS max_value, avg(abs(contribution)) AS mean_abs,
       row_number() OVER (PARTITION BY cohort ORDER BY mean_abs DESC, place)::INT AS importance_rank
FROM served_features WHERE source = 'log' GROUP BY cohort, feature, place

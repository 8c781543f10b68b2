-- Headline figures per cohort and overall.
SELECT if(grouping(l.cohort) = 1, 'all', l.cohort) AS cohort, grouping(l.cohort) = 1 AS is_total,
       count(*) AS n_predictions, count(DISTINCT site_id) AS n_sites, avg(probability) AS mean_probability,
       count(*) FILTER (risk_level = 'Low') AS n_low, count(*) FILTER (risk_level = 'Moderate') AS n_moderate,
       count(*) FILTER (risk_level = 'High') AS n_high,
       count(*) FILTER (out_of_distribution = 1) AS n_out_of_distribution,
       min(logged_at) AS first_at, max(logged_at) AS last_at
FROM prediction_log l GROUP BY ROLLUP (l.cohort)

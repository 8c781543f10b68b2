-- Totals and the newest prediction per site and cohort over the whole log.
SELECT site_id, cohort, count(*) AS n_predictions, avg(probability) AS mean_probability,
       count(*) FILTER (risk_level = 'High') AS n_high,
       count(*) FILTER (out_of_distribution = 1) AS n_out_of_distribution,
       last(prediction_id ORDER BY logged_at, prediction_id) AS newest_id, max(logged_at) AS newest_at,
       last(probability ORDER BY logged_at, prediction_id) AS newest_probability
FROM prediction_log GROUP BY site_id, cohort

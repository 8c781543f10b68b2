-- Daily figures per cohort over the whole log.
SELECT cohort, logged_at::DATE AS log_date, count(*) AS n_predictions, avg(probability) AS mean_probability,
       count(*) FILTER (risk_level = 'High') AS n_high, count(out_of_distribution) AS n_checked,
       avg((out_of_distribution = 1)::INT) AS out_of_distribution_rate
FROM prediction_log GROUP BY cohort, log_date

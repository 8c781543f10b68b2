-- Probabilities and novelty rate per site and day.
SELECT site_id, logged_at::DATE AS log_date, count(*) AS n_predictions, min(probability) AS min_probability,
       avg(probability) AS mean_probability, median(probability) AS median_probability,
       max(probability) AS max_probability, count(out_of_distribution) AS n_checked,
       avg((out_of_distribution = 1)::INT) AS out_of_distribution_rate
FROM prediction_log GROUP BY site_id, log_date

-- The drained stream has logged exactly what the batch job serves.
-- uses: score_form_requests
SELECT request_id, site_id, submitted_at AS logged_at, cohort, probability, probability_low, probability_high,
       predicted_label, risk_level, out_of_distribution::INT AS out_of_distribution, novelty_score
FROM score_form_requests

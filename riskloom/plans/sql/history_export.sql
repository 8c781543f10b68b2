-- Heart and kidney predictions, numbered from each site's newest.
SELECT prediction_id, site_id,
       row_number() OVER (PARTITION BY site_id ORDER BY logged_at DESC, prediction_id DESC) AS row_no,
       strftime(logged_at, '%Y-%m-%dT%H:%M:%S.%f+00:00') AS logged_at_text,
       cohort, probability, risk_level, out_of_distribution, patient_input
FROM prediction_log WHERE cohort IN ('heart', 'ckd')

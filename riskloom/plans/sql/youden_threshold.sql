-- The highest out-of-fold probability with the largest sensitivity plus specificity.
-- uses: score_steps
SELECT cohort, model, n_positive, n_negative,
       (tp * n_negative - fp * n_positive) / nullif(n_positive * n_negative, 0) AS best_j,
       if(best_j > 0, least(greatest(probability, 0.01), 0.99), 0.5) AS decision_threshold
FROM score_steps WHERE split = 'oof'
QUALIFY row_number() OVER (PARTITION BY cohort, model ORDER BY tp * n_negative - fp * n_positive DESC,
    probability DESC) = 1

-- Each threshold rule's mean scores, and the served rule against it.
-- uses: saved_series, fold_tests
SELECT means.* RENAME (name AS rule), coalesce(n_pairs, 0) AS n_pairs, mean_diff, p_value
FROM (
    SELECT file_id, study_id, cohort, model, name, avg((entry ->> 'threshold')::DOUBLE) AS threshold,
           avg((entry ->> 'balanced_accuracy')::DOUBLE) AS balanced_accuracy,
           avg((entry ->> 'sensitivity')::DOUBLE) AS sensitivity, avg((entry ->> 'specificity')::DOUBLE) AS specificity,
           avg((entry ->> 'precision')::DOUBLE) AS "precision", avg((entry ->> 'f1')::DOUBLE) AS f1
    FROM saved_series WHERE kind = 'ablate_threshold' GROUP BY ALL
) means
LEFT JOIN fold_tests USING (file_id, name)

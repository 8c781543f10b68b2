-- Each preparation variant against the standard one.
-- uses: saved_series, fold_tests
SELECT file_id, study_id, cohort, model, name AS variant, mean_auc, coalesce(n_pairs, 0) AS n_pairs, mean_diff,
       t_value, p_value
FROM (SELECT file_id, study_id, cohort, model, name, avg((entry ->> '$')::DOUBLE) AS mean_auc
      FROM saved_series WHERE kind = 'ablate_preproc' GROUP BY ALL)
LEFT JOIN fold_tests USING (file_id, name)

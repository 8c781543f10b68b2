-- The main model against each other model of the same study and cohort.
-- uses: current_files, fold_tests
SELECT file_id, study_id, cohort, model, n_pairs, mean_diff, t_value, p_value
FROM current_files JOIN fold_tests USING (file_id) WHERE kind = 'cv'

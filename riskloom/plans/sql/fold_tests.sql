-- The corrected resampled t-test of every comparison in the current files. The tail probability is the finite
-- series for whole degrees of freedom (Abramowitz and Stegun, 26.7.3 and 26.7.4).
-- uses: current_files, saved_folds, saved_series
WITH runs AS (
    SELECT *, try_cast(entry ->> 'fold' AS DOUBLE) AS fold, try_cast(entry ->> 'auc' AS DOUBLE) AS auc
    FROM current_files JOIN saved_folds USING (file_id) WHERE kind = 'cv'
), pairs AS (
    SELECT own.file_id, '' AS name, main.auc - own.auc AS difference,
           (main.entry ->> 'n_test')::DOUBLE AS n_test, (main.entry ->> 'n_train')::DOUBLE AS n_train
    FROM runs own JOIN runs main USING (study_id, fold)
    WHERE main.file_name = 'cv_' || own.cohort || '_transformer.json' AND main.file_id != own.file_id
    UNION ALL
    SELECT file_id, own.name, (own.entry ->> '$')::DOUBLE - (usual.entry ->> '$')::DOUBLE,
           (document ->> 'n_test')::DOUBLE, (document ->> 'n_train')::DOUBLE
    FROM saved_series own JOIN saved_series usual USING (file_id, place) JOIN current_files USING (file_id)
    WHERE own.kind = 'ablate_preproc' AND usual.name = 'standard' AND own.name != 'standard'
    UNION ALL
    SELECT file_id, own.name,
           (served.entry ->> 'balanced_accuracy')::DOUBLE - (own.entry ->> 'balanced_accuracy')::DOUBLE, 1, 4
    FROM saved_series own JOIN saved_series served USING (file_id, place)
    WHERE own.kind = 'ablate_threshold' AND served.name = 'youden' AND own.name != 'youden'
), statistics AS (
    SELECT file_id, name, count(*)::INT AS n_pairs, avg(difference) AS mean_diff,
           mean_diff / sqrt((1 / n_pairs + sum(n_test) / nullif(sum(n_train), 0))
               * if(var_samp(difference) >= 1e-20, var_samp(difference), NULL)) AS t_value
    FROM pairs WHERE difference IS NOT NULL GROUP BY file_id, name
), angles AS (
    SELECT *, n_pairs - 1 AS freedom, atan2(abs(t_value), sqrt(n_pairs - 1)) AS angle FROM statistics
)
SELECT file_id, name, n_pairs, mean_diff, t_value,
       1 - (freedom % 2) * 2 * angle / pi() - sin(angle) * coalesce(list_sum(list_transform(
           range(freedom % 2, freedom - 1, 2),
           lambda j: pow(cos(angle), j) * exp(lgamma((j + 1) / 2) - lgamma(j / 2 + 1)) / sqrt(pi()))), 0) AS p_value
FROM angles

-- Runs ranked by mean ROC area within their study and cohort.
-- uses: current_files, saved_folds
WITH runs AS (
    SELECT file_id, study_id, cohort, model, file_name, avg(try_cast(entry ->> 'auc' AS DOUBLE)) AS mean_auc,
           avg((entry ->> 'seconds')::DOUBLE) AS mean_seconds, median((entry ->> 'seconds')::DOUBLE) AS median_seconds,
           max((entry ->> 'seconds')::DOUBLE) AS max_seconds
    FROM current_files JOIN saved_folds USING (file_id) WHERE kind = 'cv'
    GROUP BY file_id, study_id, cohort, model, file_name HAVING mean_auc IS NOT NULL
)
SELECT own.* EXCLUDE (file_name),
       (SELECT 1 + count(*) FROM runs rival WHERE rival.study_id = own.study_id
            AND rival.cohort IS NOT DISTINCT FROM own.cohort AND rival.mean_auc - own.mean_auc > 1e-9)::INT AS auc_rank,
       own.mean_auc - boosted.mean_auc AS auc_minus_hgb
FROM runs own
LEFT JOIN runs boosted ON boosted.study_id = own.study_id AND boosted.file_name = 'cv_' || own.cohort || '_hgb.json'

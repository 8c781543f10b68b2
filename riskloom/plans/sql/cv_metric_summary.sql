-- Mean and standard deviation of each metric over a run's folds.
-- uses: current_files, saved_folds
SELECT file_id, study_id, cohort, model, metric, count(score)::INT AS n_folds, avg(score) AS mean_value,
       stddev_samp(score) AS sd_value
FROM (
    SELECT *, try_cast(entry ->> metric AS DOUBLE) AS score
    FROM (SELECT *, unnest(['auc', 'accuracy', 'precision', 'recall', 'f1']) AS metric FROM current_files
        WHERE kind = 'cv')
    LEFT JOIN saved_folds USING (file_id)
)
GROUP BY file_id, study_id, cohort, model, metric

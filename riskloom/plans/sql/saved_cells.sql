-- The table cells that each save of a cross-validation file would give.
-- uses: parsed_saves
WITH figures AS (
    SELECT file_id, study_id, file_name, saved_at, len(json_extract(document, '$.folds[*]')) AS n_folds,
           json_type(document, '$.folds') = 'ARRAY' AS has_folds,
           list_avg(try_cast(json_extract_string(document, '$.folds[*].auc') AS DOUBLE[])) AS auc,
           list_avg(try_cast(json_extract_string(document, '$.folds[*].seconds') AS DOUBLE[])) AS seconds
    FROM parsed_saves WHERE kind = 'cv'
)
SELECT file_id, study_id, file_name, saved_at, unnest(['folds', 'auc', 'seconds']) AS cell,
       unnest([if(has_folds, n_folds::VARCHAR, NULL), round(auc::DECIMAL(30, 9), 3)::VARCHAR,
               round(seconds::DECIMAL(30, 9), 2)::VARCHAR]) AS text
FROM figures

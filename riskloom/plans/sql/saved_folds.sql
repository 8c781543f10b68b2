-- The fold entries of the current files.
-- uses: current_files
SELECT file_id, unnest(json_extract(document, '$.folds[*]')) AS entry FROM current_files

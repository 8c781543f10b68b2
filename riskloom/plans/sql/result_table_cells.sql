-- The table cells of the current cross-validation files.
-- uses: saved_cells, current_files
SELECT study_id, file_name, cell, text
FROM saved_cells WHERE text IS NOT NULL AND file_id IN (SELECT file_id FROM current_files)

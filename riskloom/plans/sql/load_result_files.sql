-- Each file's saves and its current version.
-- uses: parsed_saves, current_files
SELECT study_id, file_name, kind, n_saves, n_unreadable, file_id, saved_at, cohort, model,
       document ->> '$.provenance.git_head' AS git_head
FROM (SELECT study_id, file_name, kind, count(*) AS n_saves, count(*) - count(document) AS n_unreadable
      FROM parsed_saves GROUP BY study_id, file_name, kind)
LEFT JOIN current_files USING (study_id, file_name, kind)

-- The named lists in the current ablation files, one row per entry. An empty list has one row without an entry.
-- uses: current_files
WITH lists AS (
    SELECT *, unnest(json_keys(members)) AS name
    FROM (SELECT file_id, study_id, cohort, model, kind, json_extract(document, CASE kind
              WHEN 'ablate_preproc' THEN 'aucs' WHEN 'ablate_threshold' THEN 'rules'
              WHEN 'ablate_conformal' THEN 'methods' END) AS members
          FROM current_files)
), entries AS (
    SELECT * EXCLUDE (members), json_extract(json_extract(members, name), '$[*]') AS entries FROM lists
)
SELECT * EXCLUDE (entries), len(entries)::INT AS n_entries, unnest(range(greatest(len(entries), 1))) AS place,
       unnest(entries) AS entry
FROM entries

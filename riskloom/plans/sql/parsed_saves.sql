-- Every save with its kind and, if it is readable, its document.
SELECT *, coalesce(nullif(regexp_extract(
           file_name, '^(cv|coverage|ablate_preproc|ablate_threshold|ablate_conformal|ablate_novelty|latency)_', 1),
           ''),
           'other') AS kind,
       CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body::JSON END AS document
FROM result_files

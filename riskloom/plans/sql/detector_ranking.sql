-- Each detector's ranks over all stored comparisons.
-- uses: current_files
WITH entries AS (
    SELECT file_id, detector, json_extract(document -> 'detectors', detector) AS entry
    FROM (SELECT *, unnest(json_keys(document, 'detectors')) AS detector FROM current_files
        WHERE kind = 'ablate_novelty')
), ranked AS (
    SELECT detector, (entry ->> 'shift_auroc')::DOUBLE AS area, (entry ->> 'cv_flag_rate')::DOUBLE AS flag_rate,
           (entry ->> 'query_us')::DOUBLE AS query_us, rank() OVER (PARTITION BY file_id ORDER BY area DESC) AS place
    FROM entries WHERE area IS NOT NULL
)
SELECT detector, count(*) AS n_files, count(*) FILTER (place = 1) AS n_first, avg(place) AS mean_rank,
       max(place)::INT AS worst_rank, avg(area) AS mean_shift_auroc, min(flag_rate) AS min_flag_rate,
       max(flag_rate) AS max_flag_rate, min(query_us) AS min_query_us, max(query_us) AS max_query_us
FROM ranked GROUP BY detector

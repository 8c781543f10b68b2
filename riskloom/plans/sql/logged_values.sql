-- The last value of each key of every logged input that is a flat JSON object. Numbers keep their spelling.
-- An object without keys has one row with a null key.
WITH objects AS (
    SELECT prediction_id, cohort,
           regexp_extract_all(patient_input, '"(?:[^"\\]|\\.)*"|[^\s{}:,"]+') AS tokens
    FROM prediction_log
    WHERE json_valid(patient_input) AND regexp_full_match(
        regexp_replace(patient_input, '"(?:[^"\\]|\\.)*"|true|false|null|-?[0-9][-+.eE0-9]*', 'v', 'g'),
        '\s*\{\s*(v\s*:\s*v\s*(,\s*v\s*:\s*v\s*)*)?\}\s*')
), members AS (
    SELECT prediction_id, cohort, tokens, unnest(range(1, greatest(len(tokens), 2), 2)) AS place FROM objects
)
SELECT prediction_id, cohort, tokens[place]::JSON ->> '$' AS field_name,
       CASE WHEN starts_with(tokens[place + 1], '"') THEN tokens[place + 1]::JSON ->> '$'
            ELSE nullif(tokens[place + 1], 'null') END AS given
FROM members
QUALIFY row_number() OVER (PARTITION BY prediction_id, field_name ORDER BY place DESC) = 1

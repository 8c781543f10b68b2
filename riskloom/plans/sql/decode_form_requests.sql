-- Every field of every distinct request, with where its value came from.
WITH answered AS (
    SELECT request_id, s.*,
           list_filter(answers, lambda a: a.field_name = s.field_name AND a.answer IS NOT NULL)[-1].answer AS answer
    FROM (SELECT DISTINCT * FROM form_requests) JOIN field_specs s USING (cohort)
), valued AS (
    SELECT *, try_cast(answer AS DOUBLE) AS typed,
           CASE WHEN kind != 'numeric' THEN NULL WHEN answer IS NULL THEN default_value
                WHEN (regexp_full_match(answer, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(try_cast(answer AS DOUBLE)))
                    AND coalesce(typed >= min_value, true) AND coalesce(typed <= max_value, true) THEN typed
           END AS number_value,
           CASE WHEN kind = 'numeric' THEN NULL WHEN answer IS NULL THEN categories[1].raw_value
                ELSE list_filter(categories, lambda c: c.caption = answer)[1].raw_value
           END AS raw_value
    FROM answered
)
SELECT request_id, cohort, field_name,
       CASE WHEN answer IS NULL THEN 'default' WHEN number_value IS NULL AND raw_value IS NULL THEN 'invalid'
            ELSE 'answer' END AS origin,
       number_value, raw_value
FROM valued

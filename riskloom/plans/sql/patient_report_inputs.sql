-- Every logged value with its label, and its caption or unit.
-- uses: logged_values
SELECT prediction_id, field_name, coalesce(field_label, field_name) AS field_label,
       if(kind = 'numeric', concat_ws(' ', text, nullif(unit, '')), coalesce(
           list_filter(categories,
               lambda c: coalesce(try_cast(c.raw_value AS DOUBLE) = number, c.raw_value = text))[1].caption,
           text)) AS display_value
FROM (
    SELECT *, coalesce(given, 'None') AS text,
           if((regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(try_cast(text AS DOUBLE))), try_cast(text AS DOUBLE), NULL) AS number
    FROM logged_values WHERE field_name IS NOT NULL
)
LEFT JOIN field_specs USING (cohort, field_name)

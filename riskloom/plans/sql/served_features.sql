-- One row per feature of each logged input (source 'log') and each valid form request (source 'form'),
-- encoded with its cohort's bundle.
-- uses: logged_values, decode_form_requests
WITH inputs AS (
    SELECT 'log' AS source, prediction_id AS id, cohort, field_name AS feature, given FROM logged_values
    UNION ALL
    SELECT 'form', request_id, cohort, field_name, coalesce(number_value::VARCHAR, raw_value) FROM decode_form_requests
    QUALIFY NOT bool_or(origin = 'invalid') OVER (PARTITION BY request_id)
), rules AS (
    SELECT * EXCLUDE (background),
           list_sum(list_transform(background, lambda b: b[place])) / len(background) AS baseline
    FROM (SELECT cohort, background, generate_subscripts(features, 1) AS place, unnest(features, max_depth := 2)
          FROM model_bundles)
), filled AS (
    SELECT *, coalesce(given, fill_value) AS text,
           if((regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                AND isfinite(try_cast(text AS DOUBLE))), try_cast(text AS DOUBLE), NULL) AS number
    FROM (SELECT DISTINCT source, id, cohort FROM inputs) JOIN rules USING (cohort)
    LEFT JOIN inputs USING (source, id, cohort, feature)
), encoded AS (
    SELECT source, id, cohort, feature, place, weight, baseline, CASE kind
        WHEN 'numeric' THEN least(greatest(coalesce(number, try_cast(fill_value AS DOUBLE)), lower_bound), upper_bound)
        WHEN 'categorical' THEN coalesce(list_position(
            list_transform(categories, lambda c: coalesce(try_cast(c AS DOUBLE) = number, c = text)), true), 0) - 1
        END AS plain
    FROM filled
), derived AS (
    SELECT source, id, CASE cohort
            WHEN 'heart' THEN MAP {
                'rate_pressure_product': x['thalach'] * x['trestbps'] / 100,
                'heart_rate_reserve': 220 - x['age'] - x['thalach'],
                'chol_age_ratio': x['chol'] / if(x['age'] = 0, 0.001, x['age'])}
            WHEN 'diabetes' THEN MAP {
                'glucose_bmi_interaction': x['glucose'] * x['bmi'] / 100,
                'insulin_glucose_ratio': x['insulin'] / if(x['glucose'] = -0.001, 'inf'::DOUBLE, x['glucose'] + 0.001)}
            WHEN 'ckd' THEN MAP {'comorbidity_count': x['htn'] + x['dm'] + x['cad']}
            WHEN 'liver' THEN MAP {
                'ast_alt_ratio': x['sgot'] / if(x['sgpt'] = -0.001, 'inf'::DOUBLE, x['sgpt'] + 0.001),
                'bilirubin_ratio': x['db'] / if(x['tb'] = -0.001, 'inf'::DOUBLE, x['tb'] + 0.001)}
            END AS formulas
    FROM (SELECT source, id, cohort, map_from_entries(list((feature, plain))) AS x FROM encoded GROUP BY ALL)
)
SELECT source, id, cohort, feature, place, weight, coalesce(plain, formulas[feature]) AS value,
       weight * (value - baseline) AS contribution
FROM encoded JOIN derived USING (source, id)

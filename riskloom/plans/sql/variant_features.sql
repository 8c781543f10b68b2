-- One row per record, variant and feature. Numeric fields come first, then derived features, then categories.
-- uses: clean_cells, stratified_split, variant_fits
WITH encoded AS (
    SELECT variant, cohort, record_id, field_name AS feature, if(f.kind = 'numeric', 0, 2000) + field_no AS place, CASE
        WHEN variant = 'keep_missing' AND number IS NULL AND text IS NULL THEN NULL
        WHEN f.kind = 'categorical' THEN coalesce(list_position(categories, coalesce(category, mode_value)), 0) - 1
        WHEN variant = 'no_clipping' THEN coalesce(number, fill)
        ELSE least(greatest(coalesce(number, fill), lower_bound), upper_bound) END AS value
    FROM clean_cells JOIN variant_fits f USING (cohort, field_name)
), derived AS (
    SELECT variant, cohort, record_id, unnest(map_keys(formulas)) AS feature,
           1000 + generate_subscripts(map_keys(formulas), 1) AS place, unnest(map_values(formulas)) AS value
    FROM (
        SELECT *, CASE cohort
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
        FROM (SELECT variant, cohort, record_id, map_from_entries(list((feature, value))) AS x
            FROM encoded GROUP BY ALL)
    )
    WHERE variant != 'no_derived'
)
SELECT * FROM (FROM encoded UNION ALL FROM derived) JOIN stratified_split USING (cohort, record_id)

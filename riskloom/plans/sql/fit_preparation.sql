-- The standard fit of every field.
-- uses: variant_fits
SELECT cohort, field_name, n_missing, if(kind = 'numeric', fill, NULL) AS median,
       if(kind = 'numeric', lower_bound, NULL) AS lower_bound, if(kind = 'numeric', upper_bound, NULL) AS upper_bound,
       mode_value, categories
FROM variant_fits WHERE variant = 'standard'

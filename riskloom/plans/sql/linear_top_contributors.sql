-- The five largest contributions to each logged input's log-odds.
-- uses: served_features
SELECT id AS prediction_id,
       row_number() OVER (PARTITION BY id ORDER BY abs(contribution) DESC, place)::INT AS contributor_no,
       feature, coalesce(field_label, array_to_string(
           list_transform(string_split(feature, '_'), lambda word: upper(word[1]) || word[2:]), ' ')) AS feature_label,
       value AS feature_value, contribution, if(contribution > 0, 'increases_risk', 'decreases_risk') AS direction
FROM served_features f LEFT JOIN field_specs s ON s.cohort = f.cohort AND s.field_name = f.feature
WHERE source = 'log' QUALIFY contributor_no <= 5

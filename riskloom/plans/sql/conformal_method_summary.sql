-- Each uncertainty method's mean statistics, and whether they equal the band's fold by fold.
-- uses: saved_series
WITH folds AS (
    SELECT *, json_extract_string(
        entry, ['coverage', 'mean_set_size', 'singleton_rate', 'both_labels_rate', 'empty_rate'])::DOUBLE[] AS figures
    FROM saved_series WHERE kind = 'ablate_conformal'
)
SELECT file_id, study_id, cohort, model, name AS method, n_entries AS n_folds, avg(figures[1]) AS coverage,
       avg(figures[2]) AS mean_set_size, avg(figures[3]) AS singleton_rate, avg(figures[4]) AS both_labels_rate,
       avg(figures[5]) AS empty_rate, avg((entry ->> 'mean_width')::DOUBLE) AS mean_width,
       if(band_entries IS NULL, NULL, n_entries = band_entries AND 5 * n_entries = coalesce(sum(len(list_filter(
           figures, lambda figure, i: abs(figure - band[i]) <= 1e-8 + 1e-5 * abs(band[i])))), 0)) AS same_as_band
FROM folds
LEFT JOIN (SELECT DISTINCT file_id, n_entries AS band_entries FROM folds WHERE name = 'band') USING (file_id)
LEFT JOIN (SELECT file_id, place, figures AS band FROM folds WHERE name = 'band') USING (file_id, place)
GROUP BY file_id, study_id, cohort, model, name, n_entries, band_entries

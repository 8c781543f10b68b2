-- The report's summary texts.
SELECT prediction_id, display_name || ' Risk Assessment' AS title,
       strftime(logged_at, '%Y-%m-%d %H:%M:%S UTC') AS generated_text, predicted_label, risk_level,
       printf('%.1f%%', probability * 100) AS probability_text,
       printf('%.1f%% %s %.1f%%', coalesce(probability_low, probability) * 100, chr(8211),
              coalesce(probability_high, probability) * 100) AS band_text,
       printf('%.0f%%', coalesce(decision_threshold, 0.5) * 100) AS threshold_text,
       if(out_of_distribution = 1, printf('%.0f%%', coalesce(novelty_score, 0) * 100), NULL) AS novelty_text
FROM prediction_log

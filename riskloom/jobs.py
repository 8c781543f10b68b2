"""Job registry, by topic and by name. Each job takes a SparkSession and an input directory and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from riskloom.plans import (
    cleaning,
    diagnostics,
    evaluation,
    experiments,
    explanation,
    exploration,
    history,
    ingestion,
    novelty,
    preparation,
    results,
    serving,
    stages,
    study,
    trained,
    training,
)
from riskloom.streaming import monitoring, scoring

Job = Callable[..., DataFrame]

TOPICS: dict[str, list[Job]] = {
    "Ingestion": [
        ingestion.ingest_paired_files,
        ingestion.ingest_headerless_files,
        ingestion.ingest_csv_files,
    ],
    "Cleaning and data quality": [
        cleaning.clean_cohorts,
        cleaning.cleaning_summary,
        cleaning.range_violations,
        cleaning.category_domain_check,
    ],
    "Exploration": [
        exploration.column_profile,
        exploration.missing_value_report,
        exploration.class_histograms,
        exploration.class_density_curves,
        exploration.class_box_statistics,
        exploration.correlation_matrix,
        exploration.target_correlation_ranking,
        exploration.pair_plot_sample,
    ],
    "Splitting and preparation": [
        preparation.stratified_split,
        preparation.split_summary,
        preparation.stratified_folds,
        preparation.fit_preparation,
        preparation.approx_preparation_fit,
        preparation.preprocess_cohorts,
        preparation.standardize_features,
        preparation.preparation_variants,
        preparation.preparation_selfcheck,
        preparation.knn_imputation,
    ],
    "Training": [
        training.logistic_scores,
        training.boosted_tree_scores,
        training.random_forest_scores,
        training.margin_classifier_scores,
        training.pretrained_model_scoring,
        training.logistic_grid_search,
        training.out_of_fold_probabilities,
        training.train_calibrated_models,
        stages.run_all_stages,
    ],
    "Evaluation and uncertainty": [
        evaluation.evaluate_models,
        evaluation.classification_report,
        evaluation.roc_curve_points,
        evaluation.precision_recall_points,
        evaluation.youden_threshold,
        evaluation.threshold_rule_comparison,
        evaluation.conformal_label_sets,
        evaluation.cv_plus_intervals,
        evaluation.label_set_statistics,
        evaluation.approx_calibration,
        evaluation.bootstrap_metric_intervals,
        evaluation.bootstrap_auc_difference,
        trained.evaluate_trained_models,
        trained.saved_bundle_bands,
    ],
    "Novelty": [
        novelty.shrunk_gaussian_fit,
        novelty.mahalanobis_novelty,
        novelty.empirical_mahalanobis_novelty,
        novelty.knn_distance_novelty,
        novelty.local_outlier_novelty,
        novelty.isolation_forest_novelty,
        novelty.one_class_boundary_novelty,
    ],
    "Explanation": [
        explanation.kmeans_background,
        explanation.shapley_attributions,
        explanation.shapley_distribution,
        explanation.shapley_waterfalls,
        explanation.explain_global_importance,
        explanation.explain_form_requests,
        explanation.linear_top_contributors,
        explanation.attribution_distribution,
        explanation.attribution_rank_agreement,
        explanation.worked_examples,
        explanation.patient_report_contributors,
    ],
    "Serving": [
        serving.validate_uploads,
        serving.score_batch_uploads,
        serving.score_patient_table,
        serving.decode_form_requests,
        serving.score_form_requests,
        trained.serve_trained_models,
        serving.replay_preparation,
    ],
    "History and reports": [
        history.append_to_history,
        history.history_export,
        history.history_dashboard,
        history.history_daily_trend,
        history.serve_and_monitor,
        history.patient_report_summary,
        history.patient_report_inputs,
    ],
    "Streams": [
        scoring.stream_score_requests,
        scoring.stream_upload_summaries,
        monitoring.stream_daily_monitor,
        monitoring.stream_site_totals,
    ],
    "Experiments": [
        experiments.tune_on_fixed_split,
        experiments.experiment_fixed_split,
        experiments.experiment_repeated_cv,
        experiments.experiment_band_coverage,
        experiments.ablation_preparation,
        experiments.ablation_threshold_rules,
        experiments.ablation_conformal_methods,
        diagnostics.experiment_novelty_rates,
        diagnostics.experiment_age_shift,
        diagnostics.ablation_novelty_detectors,
        diagnostics.experiment_explanation_stability,
        study.run_study,
    ],
    "Analysis of saved studies": [
        results.load_result_files,
        results.cv_metric_summary,
        results.cv_paired_tests,
        results.cv_leaderboard,
        results.coverage_summary,
        results.preparation_effect_tests,
        results.preparation_effect_ranges,
        results.threshold_rule_tests,
        results.conformal_method_summary,
        results.detector_ranking,
        results.latency_summary,
        results.result_table_cells,
        results.audit_published_tables,
    ],
}

JOBS: dict[str, Job] = {job.__name__: job for jobs in TOPICS.values() for job in jobs}

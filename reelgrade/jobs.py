"""Registry of all jobs, grouped by topic."""

from reelgrade.plans import (
    audits,
    factors,
    features,
    forecasts,
    grading,
    importances,
    overview,
    parsing,
    preparation,
    scoring,
    steps,
    studies,
    updates,
)
from reelgrade.streaming import feeds

JOBS_BY_TOPIC = {
    "Preparation": (
        parsing.parse_movies,
        parsing.parse_credits,
        parsing.parse_ratings,
        preparation.join_on_id,
        preparation.join_on_title,
        preparation.join_on_title_year,
        preparation.prepare_catalog,
        preparation.prepare_training,
        preparation.top_grossing_catalog,
    ),
    "Audits": (
        audits.source_quality_report,
        audits.preparation_funnel,
        audits.rejected_rows,
        audits.join_key_audit,
        audits.title_near_misses,
        audits.approx_distinct_counts,
    ),
    "Ranks and labels": (
        grading.global_rank,
        grading.top_profit_movies,
        grading.profit_grade,
        grading.profit_grade_gapped,
        grading.approx_profit_grade,
        grading.grade_profit_ranges,
        grading.grade_boundaries,
        grading.grade_by_recorded_ranges,
        grading.profitable_flag,
        grading.revenue_band,
    ),
    "Features": (
        features.shuffle_rows,
        features.train_test_split,
        features.index_category,
        features.category_vocabulary,
        features.one_hot,
        features.multi_hot,
        features.company_multi_hot,
        features.assemble_features,
        features.feature_slots,
        features.scaler_quartiles,
        features.approx_scaler_quartiles,
        features.robust_scale,
        features.feature_matrix,
        features.feature_vectors,
    ),
    "Studies": (
        overview.profit_study,
        overview.feature_matrix_study,
        studies.compare_multiclass,
        studies.compare_binary,
        importances.importance_ranking,
        importances.feature_importance,
        importances.permutation_importance,
        importances.factor_response,
        studies.grade_confusion,
        studies.profit_calibration,
        studies.forest_multiclass,
        studies.logistic_one_vs_rest,
        studies.forest_binary,
        studies.logistic_binary,
        importances.logistic_coefficients,
        studies.tune_classifiers,
    ),
    "Forecasts": (
        forecasts.encode_new_rows,
        forecasts.feature_drift,
        scoring.train_models,
        scoring.score_new_rows,
        scoring.score_with_saved_models,
        forecasts.prerelease_forecast,
        forecasts.revenue_band_study,
    ),
    "Factor reports": (
        factors.profit_by_genre,
        factors.profit_by_company,
        factors.profit_by_release_period,
        factors.revenue_by_distributor,
        factors.grade_by_factor,
        factors.single_factor_accuracy,
        factors.factor_association,
        factors.feature_correlations,
        factors.single_feature_auc,
        factors.approx_roc_curve,
    ),
    "Updates and streams": (
        updates.upsert_movies,
        updates.regrade_after_updates,
        feeds.stream_training_rows,
        feeds.stream_score_new_rows,
        feeds.stream_unseen_categories,
        feeds.stream_revenue_bands,
    ),
    "Single steps": (
        steps.select_movie_columns,
        steps.drop_rating_columns,
        steps.rename_credit_columns,
        steps.derive_movie_columns,
        steps.typed_ratings,
        steps.complete_ratings,
        steps.budgeted_ratings,
        steps.credit_sizes,
        steps.first_lead_genders,
        steps.second_lead_genders,
        steps.company_name_lists,
        steps.release_years,
        steps.release_months,
        steps.cleaned_titles,
        steps.genre_lists,
        steps.movie_profits,
        steps.sort_by_profit,
        steps.preview_catalog,
        steps.count_prepared,
        steps.count_profitable,
        steps.grade_labels,
        steps.normalized_numbers,
        steps.held_out_predictions,
        steps.recorded_grade_accuracy,
        steps.vote_auc_by_year,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_TOPIC.values() for job in jobs}

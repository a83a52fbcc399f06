"""Every job by name, for the command line and for callers that pick jobs at run time."""

from __future__ import annotations

from farelens.plans import archive, demand, for_hire, holdouts, payments, profiles, study, tips, trip_study, vintages
from farelens.streaming import counts, scoring

JOBS = {
    "complete_study_rows": study.complete_study_rows,
    "outlier_preset_counts": study.outlier_preset_counts,
    "scatter_density": study.scatter_points,
    "scatter_density_binned": study.scatter_bands,
    "trip_correlations": study.trip_correlations,
    "distance_on_passengers_fit": study.distance_on_passengers_fit,
    "total_on_passengers_fit": study.total_on_passengers_fit,
    "payment_on_total_logit": study.payment_on_total_logit,
    "payment_logit_summary": study.payment_logit_summary,
    "payment_logit_standard_errors": study.payment_logit_standard_errors,
    "payment_logit_auc": study.payment_logit_auc,
    "payment_logit_class_metrics": study.payment_logit_class_metrics,
    "payment_logit_confusion": study.payment_logit_confusion,
    "study_linear_rmse": study.study_linear_rmse,
    "study_model_scores": study.study_model_scores,
    "trip_study_report": study.trip_study_report,
    "trimmed_trip_summary": study.trimmed_trip_summary,
    "trip_numeric_summary": study.trip_numeric_summary,
    "trip_quartiles_approx": study.trip_quartiles_approx,
    "preview_trips": study.preview_trips,
    "study_random_split": study.study_random_split,
    "green_trip_study": trip_study.green_trip_study,
    "yellow_trip_study": trip_study.yellow_trip_study,
    "for_hire_mix": for_hire.for_hire_mix,
    "zone_market_share": for_hire.zone_market_share,
    "for_hire_mix_sampled": for_hire.for_hire_mix_sampled,
    "provider_shared_crosstab": for_hire.provider_shared_crosstab,
    "label_for_hire_trips": for_hire.label_for_hire_trips,
    "harmonize_yellow_vintages": vintages.harmonize_yellow_vintages,
    "harmonize_green_vintages": vintages.harmonize_green_vintages,
    "yellow_card_trips": vintages.yellow_card_trips,
    "green_payment_class_rows": vintages.green_payment_class_rows,
    "raw_payment_code_counts": vintages.raw_payment_code_counts,
    "vintage_drift_profile": vintages.vintage_drift_profile,
    "payment_type_counts": vintages.payment_type_counts,
    "card_tip_profile": vintages.card_tip_profile,
    "describe_trip_sources": profiles.describe_trip_sources,
    "describe_scoring_sets": profiles.describe_scoring_sets,
    "scoring_completeness": profiles.scoring_completeness,
    "yellow_tip_models": tips.yellow_tip_models,
    "yellow_tip_model_quality": tips.yellow_tip_model_quality,
    "yellow_tip_predictions": tips.yellow_tip_predictions,
    "green_payment_models": payments.green_payment_models,
    "green_payment_model_quality": payments.green_payment_model_quality,
    "green_payment_scores": payments.green_payment_scores,
    "green_payment_predictions": payments.green_payment_predictions,
    "for_hire_mix_stream": counts.for_hire_mix_stream,
    "payment_type_counts_stream": counts.payment_type_counts_stream,
    "yellow_tip_predictions_stream": scoring.yellow_tip_predictions_stream,
    "green_payment_predictions_stream": scoring.green_payment_predictions_stream,
    "csv_layout_roundtrip": archive.csv_layout_roundtrip,
    "load_trip_archive": archive.load_trip_archive,
    "study_holdout_metrics": holdouts.study_holdout_metrics,
    "tip_model_holdout": holdouts.tip_model_holdout,
    "tip_model_transfer": holdouts.tip_model_transfer,
    "payment_model_calibration": holdouts.payment_model_calibration,
    "scoring_feature_drift": holdouts.scoring_feature_drift,
    "tip_models_incremental": tips.tip_models_incremental,
    "trip_rank_correlations": study.trip_rank_correlations,
    "robust_trip_fits": study.robust_trip_fits,
    "zone_demand_forecast": demand.zone_demand_forecast,
    "zone_travel_times": demand.zone_travel_times,
    "peak_trips_under_way": demand.peak_trips_under_way,
    "shared_ride_potential": demand.shared_ride_potential,
}

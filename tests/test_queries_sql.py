"""Each query with reference SQL returns the same rows as DuckDB over the same tables."""

import duckdb
import pytest

from clickwise.plans import associations, cleaning, combinations, features, jobs, lines, merging, reports, scoring, users
from tests.helpers import multiset

TABLES = ["impressions", "impression_lines", "models", "vocabularies", "logistic_terms", "forest_nodes"]

CASES = [
    (cleaning.clean_impressions, cleaning.CLEAN_IMPRESSIONS_SQL),
    (cleaning.epoch_hour, cleaning.EPOCH_HOUR_SQL),
    (cleaning.daypart, cleaning.DAYPART_SQL),
    (cleaning.normalize_os, cleaning.NORMALIZE_OS_SQL),
    (cleaning.os_spelling_report, cleaning.OS_SPELLING_REPORT_SQL),
    (cleaning.exact_quartiles, cleaning.EXACT_QUARTILES_SQL),
    (cleaning.quartile_bucket, cleaning.QUARTILE_BUCKET_SQL),
    (cleaning.label_to_int, cleaning.LABEL_TO_INT_SQL),
    (cleaning.stringify, cleaning.STRINGIFY_SQL),
    (cleaning.fill_missing, cleaning.FILL_MISSING_SQL),
    (reports.daypart_click_rate, reports.DAYPART_CLICK_RATE_SQL),
    (reports.click_rate_cube, reports.CLICK_RATE_CUBE_SQL),
    (reports.publisher_click_rate, reports.PUBLISHER_CLICK_RATE_SQL),
    (reports.hourly_click_counts, reports.HOURLY_CLICK_COUNTS_SQL),
    (reports.top_publishers, reports.TOP_PUBLISHERS_SQL),
    (reports.user_activity, reports.USER_ACTIVITY_SQL),
    (reports.daily_reach, reports.DAILY_REACH_SQL),
    (reports.class_balance, reports.CLASS_BALANCE_SQL),
    (reports.class_weights, reports.CLASS_WEIGHTS_SQL),
    (reports.missing_value_report, reports.MISSING_VALUE_REPORT_SQL),
    (reports.publisher_daily_click_rate, reports.PUBLISHER_DAILY_CLICK_RATE_SQL),
    (reports.interest_click_rate, reports.INTEREST_CLICK_RATE_SQL),
    (scoring.lift_by_decile, scoring.LIFT_BY_DECILE_SQL),
    (features.category_index, features.CATEGORY_INDEX_SQL),
    (features.feature_stages, features.FEATURE_STAGES_SQL),
    (features.one_hot, features.ONE_HOT_SQL),
    (features.reindex, features.REINDEX_SQL),
    (features.forest_feature_usage, features.FOREST_FEATURE_USAGE_SQL),
    (features.forest_tree_shapes, features.FOREST_TREE_SHAPES_SQL),
    (features.dedup_impressions, features.DEDUP_IMPRESSIONS_SQL),
    (features.impid_conflicts, features.IMPID_CONFLICTS_SQL),
    (features.assemble_features, features.ASSEMBLE_FEATURES_SQL),
    (features.unseen_category_rate, features.UNSEEN_CATEGORY_RATE_SQL),
    (associations.feature_drift, associations.FEATURE_DRIFT_SQL),
    (users.click_rate_by_exposure, users.CLICK_RATE_BY_EXPOSURE_SQL),
    (users.click_history, users.CLICK_HISTORY_SQL),
    (users.robot_traffic_job, users.ROBOT_TRAFFIC_JOB_SQL),
    (lines.parse_impression_lines, lines.PARSE_IMPRESSION_LINES_SQL),
    (lines.quarantine_malformed_lines, lines.QUARANTINE_MALFORMED_LINES_SQL),
    (lines.redelivered_impids, lines.REDELIVERED_IMPIDS_SQL),
    (lines.late_lines_report, lines.LATE_LINES_REPORT_SQL),
    (lines.clean_lines_table, lines.CLEAN_LINES_TABLE_SQL),
    (scoring.logistic_score, scoring.LOGISTIC_SCORE_SQL),
    (scoring.forest_score, scoring.FOREST_SCORE_SQL),
    (scoring.outcome_filter, scoring.OUTCOME_FILTER_SQL),
    (scoring.prediction_metrics, scoring.PREDICTION_METRICS_SQL),
    (scoring.confusion_matrix, scoring.CONFUSION_MATRIX_SQL),
    (scoring.precision_recall, scoring.PRECISION_RECALL_SQL),
    (scoring.accuracy_error, scoring.ACCURACY_ERROR_SQL),
    (scoring.roc_auc, scoring.ROC_AUC_SQL),
    (scoring.roc_curve, scoring.ROC_CURVE_SQL),
    (scoring.auc_by_exchange, scoring.AUC_BY_EXCHANGE_SQL),
    (scoring.daily_model_auc, scoring.DAILY_MODEL_AUC_SQL),
    (scoring.score_calibration, scoring.SCORE_CALIBRATION_SQL),
    (scoring.threshold_sweep, scoring.THRESHOLD_SWEEP_SQL),
    (scoring.model_agreement, scoring.MODEL_AGREEMENT_SQL),
    (scoring.export_projection, scoring.EXPORT_PROJECTION_SQL),
    (combinations.score_lookup_table, combinations.SCORE_LOOKUP_TABLE_SQL),
    (merging.merge_lines_job, merging.MERGE_LINES_JOB_SQL),
    (jobs.predict_lines_to_csv, jobs.PREDICT_LINES_TO_CSV_SQL),
]


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _norm_rows(rows):
    out = []
    for r in rows:
        row = []
        for v in r:
            if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
                v = v.replace(tzinfo=None)
            if type(v).__name__ == "Decimal":
                v = float(v)
            row.append(v)
        out.append(row)
    return multiset(out)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, data_dir, scale, query, sql):
    folder = f"{data_dir}/{scale}"
    got = _norm_rows(query(spark, folder).collect())
    ref = _norm_rows(_duck(folder).execute(sql).fetchall())
    assert len(got) == len(ref)
    assert [[round(x, 6) if isinstance(x, float) else x for x in r] for r in got] == \
        [[round(x, 6) if isinstance(x, float) else x for x in r] for r in ref]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_associations_match_reference_sql(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    got = sorted(associations.feature_click_association(spark, folder).collect())
    ref = sorted(_duck(folder).execute(associations.FEATURE_CLICK_ASSOCIATION_SQL).fetchall())
    assert [(r[0], r[1], r[3]) for r in got] == [(r[0], r[1], r[3]) for r in ref]
    assert [r.chi_squared for r in got] == pytest.approx([r[2] for r in ref], rel=1e-9)
    assert all(0 <= r.p_value <= 1 for r in got)

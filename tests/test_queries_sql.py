"""Each job's result at the smallest scale against its DuckDB statement."""

import pytest
from frames import mismatches

from claimrate.plans import duckdb_sql as sql
from claimrate.plans import ingest, modelling, portfolio

CASES = [
    (ingest.policy_table_scan, sql.POLICY_TABLE_SQL),
    (ingest.policy_table_write, sql.POLICY_TABLE_SQL),
    (ingest.request_records_source, sql.REQUEST_FRAME_SQL),
    (ingest.request_duplicate_deliveries, sql.REQUEST_DUPLICATE_DELIVERIES_SQL),
    (portfolio.claim_frequency, sql.CLAIM_FREQUENCY_SQL),
    (portfolio.select_features_target, sql.FEATURES_AND_TARGET_SQL),
    (portfolio.extract_exposure_weight, sql.EXPOSURE_WEIGHT_SQL),
    (portfolio.duplicate_policy_ids, sql.DUPLICATE_POLICY_IDS_SQL),
    (portfolio.training_row_checks, sql.TRAINING_ROW_CHECKS_SQL),
    (portfolio.quarantine_policy_rows, sql.SET_ASIDE_ROWS_SQL),
    (portfolio.portfolio_totals, sql.PORTFOLIO_TOTALS_SQL),
    (portfolio.level_exposure_profile, sql.LEVEL_EXPOSURE_PROFILE_SQL),
    (portfolio.exposure_cells, sql.EXPOSURE_CELLS_SQL),
    (portfolio.train_test_split, sql.TRAIN_TEST_SPLIT_SQL),
    (portfolio.kfold_assign, sql.KFOLD_ASSIGN_SQL),
    (portfolio.split_summary, sql.SPLIT_SUMMARY_SQL),
    (portfolio.fold_summary, sql.FOLD_SUMMARY_SQL),
    (modelling.category_vocabulary, sql.CATEGORY_VOCABULARY_SQL),
    (modelling.one_hot_encode, sql.ONE_HOT_ENCODE_SQL),
    (modelling.one_hot_encode_lenient, sql.ONE_HOT_ENCODE_LENIENT_SQL),
    (modelling.feature_vector_assemble, sql.FEATURE_VECTOR_SQL),
    (modelling.request_unseen_levels, sql.REQUEST_UNSEEN_LEVELS_SQL),
    (modelling.r2_unweighted, sql.AREA_RATE_R2_UNWEIGHTED_SQL),
    (modelling.r2_weighted, sql.AREA_RATE_R2_WEIGHTED_SQL),
    (modelling.weighted_stump, sql.WEIGHTED_STUMP_SQL),
    (modelling.weighted_tree_depth2, sql.WEIGHTED_TREE_DEPTH2_SQL),
    (modelling.deterministic_cv_depth_grid, sql.DETERMINISTIC_CV_DEPTH_GRID_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, small_dir, job, statement):
    assert mismatches(job(spark, small_dir), statement, small_dir) == []

"""Test that queries expressible in plain SQL return the same rows as their reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import assert_same_rows, rows_of, run_reference_sql
from weekwatch.operators.splitting import TooFewRowsError
from weekwatch.queries.registry import QUERIES

EXPECTED_ROW_COUNTS = {
    "log_quality_report": 5,
    "run_summary": 5,
    "source_overlap": 21,
    "indicator_cooccurrence": 55,
}
VALIDATION_DEPENDENT_PREFIXES = (
    "anomaly_rate",
    "autoencoder_",
    "decision_history",
    "detect_",
    "explained_decisions",
    "flagged_scores",
    "fused_",
    "planted_incident_drill",
    "score_",
    "source_scores",
    "stream_auth_scoring",
    "sweep_all_user_weeks",
    "top_",
)
SIZE_DEPENDENT_QUERIES = [
    "alert_evidence_events",
    "failures_before_success",
    "logon_sessions",
    "site_rule_tags",
    "split_profiles",
    "threshold_sweep",
    "watch_word_weekly",
    "weekly_feature_drift",
    "writes_while_mounted",
]


def run_query(spark, name: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    result = QUERIES[name](spark, data_dir)
    return result.columns, rows_of(result)


def prefetch_query_results(spark, query_names, data_dir: str):
    """Yield futures keyed by query name. Queries run concurrently because a small query leaves most cores idle."""
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(run_query, spark, name, data_dir) for name in query_names}
    pool.shutdown(cancel_futures=True)


def assert_matches_reference_sql(
    name: str, data_dir: str, columns: list[str], rows: list[tuple]
) -> None:
    expected_columns, expected_rows = run_reference_sql(name, data_dir)
    assert columns == expected_columns
    assert expected_rows
    assert_same_rows(rows, expected_rows)


class TestOnEmptyTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def runs(spark, empty_dir):
        yield from prefetch_query_results(spark, QUERIES, empty_dir)

    @pytest.mark.parametrize("name", QUERIES)
    def test_returns_expected_row_count_or_raises_too_few_rows(self, runs, name):
        if (
            name.startswith(VALIDATION_DEPENDENT_PREFIXES)
            and name != "detect_and_explain_uploads"
        ):
            with pytest.raises(TooFewRowsError, match="auth has 0"):
                runs[name].result()
        else:
            assert len(runs[name].result()[1]) == EXPECTED_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_scale_code_paths_match_reference_sql(
    spark, awkward_dir, large_scale_paths, name
):
    assert_matches_reference_sql(
        name, awkward_dir, *run_query(spark, name, awkward_dir)
    )

"""Query plans must return the same rows when tasks are retried, for example after executor loss."""

import re

import pytest

from tests.llm.corpus import make_df, random_text
from weekwatch.llm import frames
from weekwatch.llm.mixing import Mixture, mix_sources
from weekwatch.llm.near_duplicates import near_duplicate_groups
from weekwatch.llm.sharding import shuffle_into_shards

ROW_ID_FUNCTION = "monotonically_increasing_id"
SHUFFLE_PATTERN = re.compile("Repartition|Aggregate|Join|Window|Deduplicate")
ROW_ID_OPERATORS = {
    "near_duplicates": near_duplicate_groups,
    "sharding": lambda docs: shuffle_into_shards(docs, shards=3),
    "mixing": lambda docs: mix_sources(docs, Mixture({"web": 1})),
}


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture each materialized table's logical plan, forcing the low-file-count and skewed-bucket code paths."""
    plans = []
    original_materialize = frames.materialize

    def materialize_spy(df, label):
        plans.append(df._jdf.queryExecution().analyzed().toString())
        return original_materialize(df, label)

    monkeypatch.setattr(frames, "materialize", materialize_spy)
    monkeypatch.setattr(frames, "_SPARE_FILES", 0)
    monkeypatch.setattr("weekwatch.llm.mixing.LANE_ROWS", 2)
    return plans


@pytest.mark.parametrize("name", ROW_ID_OPERATORS)
def test_row_ids_are_materialized_before_any_shuffle(spark, stored_plans, name):
    """A retried task may assign different row IDs, so a downstream shuffle could mix IDs from both attempts."""
    rows = [(i % 2, random_text(i % 2, 20), "web") for i in range(12)]
    ROW_ID_OPERATORS[name](
        make_df(spark, rows, "doc_id bigint, text string, source string")
    )
    downstream_plans = [
        plan.rpartition(ROW_ID_FUNCTION)[0]
        for plan in stored_plans
        if ROW_ID_FUNCTION in plan
    ]
    assert downstream_plans
    assert SHUFFLE_PATTERN.findall("".join(downstream_plans)) == []

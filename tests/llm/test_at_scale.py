"""Check that code paths used only for large corpora give the same results as the default paths."""

import os

import pytest

from curbline.distributed import lookups
from curbline.llm import queries
from curbline.llm.simhash import drop_near_duplicates
from tests.executor_loss import assert_recovers_from_executor_loss
from tests.support import assert_same_rows, final_plan


@pytest.fixture(scope="module")
def data_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


def distinct_documents(spark, data_dir):
    return drop_near_duplicates(queries.read_table(spark, data_dir, "documents"))


@pytest.mark.parametrize(
    "query", [queries.quality_verdicts, queries.toxicity_scores, distinct_documents]
)
def test_results_match_without_broadcast_joins(
    spark, scattered, data_dir, monkeypatch, query
):
    expected = query(spark, data_dir).toArrow()
    monkeypatch.setattr(lookups, "MAX_BROADCAST_VALUES", 0)
    assert_same_rows(query(scattered, data_dir), expected)


@pytest.mark.parametrize("query", [queries.personal_data, queries.benchmark_overlap])
def test_text_search_evaluates_udf_once_without_shuffle(spark, data_dir, query):
    plan = final_plan(query(spark, data_dir))
    assert plan.count("ArrowEvalPython") == plan.count("over_chunks") == 1
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "query", [queries.deduplicated_lines, queries.simhash_groups, queries.packed_pieces]
)
def test_results_match_after_shuffle_output_loss(spark, data_dir, query):
    assert_recovers_from_executor_loss(spark, query, data_dir)

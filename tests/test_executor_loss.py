"""Jobs that number, rank or pair rows must return the same results after a stage retry."""

import pytest

from curbline.queries import duplicates, profiles
from tests.executor_loss import assert_recovers_from_executor_loss


@pytest.mark.parametrize("query", [duplicates.match_reversals, profiles.summary_stats])
def test_results_are_unchanged_after_shuffle_output_loss(spark, awkward_dir, query):
    assert_recovers_from_executor_loss(spark, query, awkward_dir)

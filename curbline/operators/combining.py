"""Helpers for combining partial results into a report."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from curbline.functions.sql import aliased_columns


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def fill_missing_keys(
    defaults: DataFrame, parts: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Merge ``parts`` into a report with a row for every key in ``defaults``, even without data.

    At most one part may have metrics for a given key. If none does, counts that are zero in
    ``defaults`` stay zero and all other metrics are null.
    """
    combined = union_by_name([defaults, *parts])
    metrics = {name: f"max({name})" for name in combined.columns if name not in keys}
    return combined.groupBy(*keys).agg(*aliased_columns(**metrics))

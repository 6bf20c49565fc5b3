"""Collection aggregates over high-cardinality keys, with nearly one group per row."""

from pyspark.sql import DataFrame

from curbline.distributed.scratch import checkpoint

OBJECT_HASH_SETTING = "spark.sql.execution.useObjectHashAggregateExec"


def run_sort_aggregate(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame, using sort-based aggregation for functions like ``collect_set``.

    By default, Spark hashes the first 128 groups and then falls back to sorting anyway, storing a
    second copy of each row's key. An explicit ``OBJECT_HASH_SETTING`` on the session is respected.
    """
    conf = df.sparkSession.conf
    if conf.get(OBJECT_HASH_SETTING, None) is not None:
        return checkpoint(df)
    conf.set(OBJECT_HASH_SETTING, False)
    try:
        return checkpoint(df)
    finally:
        conf.unset(OBJECT_HASH_SETTING)

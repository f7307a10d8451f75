"""Helpers to temporarily override session config and inspect physical plans."""

import contextlib

from pyspark.sql import DataFrame, SparkSession

from scoped_retrieval.plans import sizing

# Low thresholds force small test data through the plans intended for large data.
LARGE_PLAN_CONF = {
    sizing.BROADCAST_BYTES: 0,
    sizing.TILE_ROWS: 24,
    sizing.TASK_ROWS: 12,
    sizing.BUCKET_ROWS: 16,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@contextlib.contextmanager
def configured(spark: SparkSession, settings: dict):
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )

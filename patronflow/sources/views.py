"""Publishing relations under stable names for ad-hoc SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def publish_views(spark: SparkSession, layers: dict[str, dict[str, DataFrame]]) -> DataFrame:
    """Register every relation as a temporary view and report its row count by name.

    ``layers`` maps a layer name ('raw', 'staging', 'marts') to relations by
    view name. The counts are taken by querying each view through SQL, so a
    name that fails to resolve fails the job.
    """
    parts = []
    for layer, frames in layers.items():
        for name, df in frames.items():
            df.createOrReplaceTempView(name)
            parts.append(
                spark.sql(f"SELECT COUNT(*) AS row_count FROM `{name}`").select(
                    F.lit(layer).alias("layer"), F.lit(name).alias("name"), "row_count"
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Writing tables: partitioned rebuilds, keyed appends and partition upserts.

Tables are folders of Parquet files.  Rewrites use dynamic partition overwrite,
so a write replaces only the partitions it produces.  Upserts first stage their
result in a folder of their own and only then replace the touched partitions,
because Spark cannot overwrite a table it is reading in the same job.  Writes
of one table are assumed to come from one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str],
                      sort_cols: Sequence[str] = (), mode: str = "overwrite",
                      spread: str | None = "size") -> None:
    """Write ``df`` partitioned by ``partition_cols``, rows sorted inside each file.

    With ``mode='overwrite'`` only the partitions present in ``df`` are replaced.
    Rows are clustered by partition first so that small partitions are written by
    one task each; adaptive execution splits large ones.  They are then sorted by ``sort_cols`` so Parquet statistics prune well.
    Adaptive execution also packs partitions together by their size, but each costs a file.  ``spread="count"`` deals them
    evenly to all shuffle partitions instead: for many partitions that are small each (a day of slots, a response).
    With ``None`` each task writes the rows it has, without a shuffle: for a handful of partitions.
    """
    partition_cols = list(partition_cols)
    out = df
    if partition_cols and spread == "count":
        out = out.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *partition_cols)
    elif partition_cols and spread == "size":
        out = out.hint("rebalance", *[F.col(c) for c in partition_cols])
    if sort_cols or partition_cols and spread:
        out = out.sortWithinPartitions(*partition_cols, *sort_cols)
    (out.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path))


def append(df: DataFrame, path: str, partition_cols: Sequence[str] = ()) -> None:
    """Append a batch; a table that does not exist yet is created."""
    writer = df.write.mode("append")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(path)


def new_keys_only(batch: DataFrame, existing: DataFrame | None, keys: Sequence[str]) -> DataFrame:
    """Rows of ``batch`` whose key ``existing`` does not hold (a left anti join)."""
    if existing is None:
        return batch
    held = existing.select(*keys).where(" AND ".join(f"`{k}` IS NOT NULL" for k in keys))
    return batch.join(held, on=list(keys), how="left_anti")


def upsert_partitions(spark: SparkSession, path: str, batch: DataFrame, keys: Sequence[str],
                      partition_col: str, staging_root: str,
                      sort_cols: Sequence[str] = (), spread: str = "size") -> DataFrame:
    """Replace or insert whole rows of ``batch`` by ``keys`` in a partitioned table.

    Only partitions that hold a batch row are rewritten: their untouched rows are
    carried over with an anti join, the batch rows added, the result staged in a
    fresh folder below ``staging_root`` and then written over those partitions.
    The batch is checkpointed first so its plan runs once.  Applying the same
    batch twice changes nothing.  ``spread`` is that of :func:`write_partitioned`.  Returns the staged rows.
    """
    keys = list(keys)
    batch = batch.checkpoint(eager=True)
    if not table_exists(spark, path):
        write_partitioned(batch, path, [partition_col], sort_cols, spread=spread)
        return batch
    # the touched partition values are few (days of one batch); naming them lets
    # the scan of the current table skip every other partition
    touched = [r[0] for r in batch.select(partition_col).distinct().collect()]
    current = spark.read.parquet(path)
    carried = (current.where(F.col(partition_col).isin(touched))
               .join(batch.select(*keys), on=keys, how="left_anti"))
    merged = carried.unionByName(batch.select(*current.columns))
    staging = f"{staging_root.rstrip('/')}/upsert-{uuid.uuid4().hex[:12]}"
    merged.write.mode("errorifexists").parquet(staging)
    staged = spark.read.parquet(staging)
    write_partitioned(staged, path, [partition_col], sort_cols, spread=spread)
    return staged


def stage_by(df: DataFrame, path_prefix: str, partition_cols: Sequence[str], spread: str | None = "size") -> DataFrame:
    """Write ``df`` once, partitioned by ``partition_cols``, and return the stored copy.

    The copy lands in a new folder named after ``path_prefix`` and is read back
    with the original schema (partition values are not re-inferred).

    Jobs that then work piece by piece (per feed, per year) filter on those
    columns, so every piece reads only its own partitions instead of the whole
    intermediate result.  Writing also cuts the lineage, so a lost executor
    never forces the parse to run again.
    """
    path = f"{path_prefix}-{uuid.uuid4().hex[:12]}"
    write_partitioned(df, path, partition_cols, mode="errorifexists", spread=spread)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Session helpers: the shared folder that jobs write their tables into.

Jobs that persist tables (raw appends, landing Parquet, weather tables, models)
write below the folder the cluster names in ``spark.checkpoint.dir``.  That folder
is shared by all executors, so written tables survive the loss of any executor,
and the same folder is where ``DataFrame.checkpoint`` cuts long lineages.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str | None:
    """The checkpoint folder configured for this session, or None."""
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    return spark.conf.get(CHECKPOINT_CONF, None) or None


def ensure_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, creating a local one only when none is set.

    On a cluster the folder must come from ``spark.checkpoint.dir`` (a missing
    setting is an error there); the local fallback exists only for
    ``local[...]`` sessions such as tests.
    """
    folder = shared_folder(spark)
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        folder = tempfile.mkdtemp(prefix="wattline-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    root = ensure_shared_folder(spark).rstrip("/")
    return f"{root}/wattline/{job}-{uuid.uuid4().hex[:12]}"


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries planned and run inside free their shuffle files when they end, not when the driver collects its garbage.

    For steps whose result is stored: nothing reads their shuffle files again.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used before a job both writes a result and returns it, so the returned rows
    are the rows that were written, even after the target table has changed.
    """
    ensure_shared_folder(df.sparkSession)
    with short_lived_shuffles(df.sparkSession):
        return df.select("*").checkpoint(eager=True)

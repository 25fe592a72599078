"""Session helpers: a configured SparkSession and the shared scratch folder.

Jobs that must cut lineage or persist intermediate tables use the folder the
cluster names in ``spark.checkpoint.dir``.  The library never invents one:
when it is unset, callers (tests, local runs) set it before calling.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app_name: str = "tickframe",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A SparkSession with the settings the jobs are tuned for.

    On a cluster pass the master URL and a shuffle partition count sized so a
    partition fits in executor memory; AQE coalesces and splits skewed
    partitions at run time.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's configured shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


ROWS_A_TASK = 250_000


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` over as many partitions as its ``rows`` need, if a task alone would get too many.

    Sorts and joins on ``keys`` that follow then need the same memory per task however large the table is.
    The number is given, because adaptive execution merges partitions by their packed size.
    """
    parts = rows // ROWS_A_TASK + 1
    return df.repartition(max(parts, df.sparkSession.sparkContext.defaultParallelism), *keys) if parts > 1 else df


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Read from the running context or ``spark.checkpoint.dir``.  Only a local
    session with neither set gets a fresh folder of its own (as tests and
    single-machine runs do); on a cluster the setting must name a folder that
    every executor can reach.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if conf:
            sc.setCheckpointDir(conf)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        else:
            raise RuntimeError(
                "no checkpoint folder: set spark.checkpoint.dir to a folder every executor can reach")
        folder = sc.getCheckpointDir()
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint folder, unique to this call."""
    return f"{checkpoint_root(spark).rstrip('/')}/tickframe/{name}-{uuid.uuid4().hex}"


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the checkpoint folder and cut its lineage.

    Used where later steps read a result several times, or where a value
    (such as a range-partition id) must not change if a stage is recomputed
    after an executor is lost.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)

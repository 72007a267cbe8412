"""Session settings the jobs rely on."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Pins the session time zone to UTC, the zone every table is stored in."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Uses the session's ``spark.checkpoint.dir``; only a local session without one gets a scratch folder.

    On a cluster the folder must be shared storage that outlives any executor,
    so a missing setting there is an error rather than a silent local path.
    """
    d = checkpoint_dir(spark)
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running iterative jobs")
        d = tempfile.mkdtemp(prefix="terrahex-ckpt-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d


def materialize(df: DataFrame) -> DataFrame:
    """Writes ``df`` to the reliable checkpoint folder and cuts its lineage.

    Iterative jobs call this once per round so each round plans against a
    small stored table instead of the whole history of earlier rounds, and a
    lost executor re-reads the checkpoint instead of recomputing the rounds.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)

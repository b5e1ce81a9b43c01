"""Checkpointing and staging on shared storage, so intermediate results survive executor loss."""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count


def get_scratch_root(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    Only a session on one machine may leave the setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="slotcast-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that every later use sees the same rows and partitioning."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_measure(
    df: DataFrame, size_col: Column | None = None
) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and, in the same pass, count its rows or sum ``size_col`` if given."""
    observation = Observation()
    total = count("*") if size_col is None else F.sum(size_col)
    checkpointed_df = checkpoint_rows(df.observe(observation, total.alias("total")))
    return checkpointed_df, observation.get["total"] or 0


def stage_to_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back.

    A checkpoint keeps the size estimate of its source plan, and that estimate grows exponentially
    in iterative joins. Reading from Parquet gives the optimizer the actual size instead.
    """
    spark = df.sparkSession
    staging_path = new_scratch_path(spark, "stage")
    df.write.parquet(staging_path)
    return spark.read.schema(df.schema).parquet(staging_path)

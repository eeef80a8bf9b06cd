"""Session-level helpers: the shared working folder and results written to it."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stores, staging data and stream checkpoints live below it, so they survive
    the loss of any executor. The setting is required: a machine-local folder
    would not be visible to other executors.
    """
    path = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # One machine runs every task in local mode, so a folder on it is shared.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tracecraft-"))
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder below the shared folder and read it back.

    Cuts the lineage of a result that several later steps reuse, so a lost
    executor recomputes from the written files, not from the raw scan.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return read_written(spark, path, df.schema)


def read_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back Parquet files a job wrote, with the schema it wrote them with.

    An empty result leaves no data files to infer a schema from; with the
    schema given it reads back as an empty frame.
    """
    return spark.read.schema(schema).parquet(path)


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/tracecraft/{name}/{uuid.uuid4().hex}"


def store_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """The lasting store ``name`` for the tables in ``data_dir``: the same folder below the shared folder in every run."""
    return f"{shared_dir(spark)}/tracecraft/stores/{name}-{uuid.uuid5(uuid.NAMESPACE_URL, data_dir.rstrip('/')).hex}"


def table_path(data_dir: str, table: str) -> str:
    """Location of a stored table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def stream_path(data_dir: str, table: str) -> str:
    """Glob naming a stored table for a streaming file source.

    A streaming source needs a folder or a glob; the glob works whether the
    table is one file or a folder of files.
    """
    return table_path(data_dir, table) + "*"

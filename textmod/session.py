"""Session helpers: a configured local session for tests and tools, and a shared work folder.

Jobs that must persist intermediate tables (sinks, lineage cuts, streaming checkpoints) write
below the folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "textmod") -> SparkSession:
    """A local session with the settings the jobs are tuned for (AQE on, UTC, UI off)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables: ``spark.checkpoint.dir`` (or the
    context's checkpoint directory).  A local session without one uses a folder below its warehouse; on a
    cluster, whose machines may not share that, the setting is required."""
    root = spark.conf.get(_CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {_CHECKPOINT_CONF} to a folder that the driver and all executors share")
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_work"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked through Hadoop so that any file system scheme works."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(os.path.expanduser(path))
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def empty_files(spark: SparkSession, path: str) -> list[str]:
    """The files without content below a folder, file or glob; hidden ones don't count."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.expanduser(path))
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for root in fs.globStatus(target) or []:
        files = fs.listFiles(root.getPath(), True)
        while files.hasNext():
            file = files.next()
            if file.getLen() == 0 and not file.getPath().getName().startswith(("_", ".")):
                found.append(file.getPath().toString())
    return found


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a Parquet table in the shared work folder and read back.

    This cuts the lineage: later steps read the table instead of recomputing it, also after an
    executor is lost, and Spark knows its true size when it chooses a join."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_once(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> bool:
    """Writes ``df`` to the new folder ``path``, whole or not at all; False if it was there before.

    The rows are written beside it under a hidden name and then renamed, so a stopped job leaves
    nothing that readers see, and running it again is safe."""
    spark = df.sparkSession
    if path_exists(spark, path):
        return False
    parent, name = path.rstrip("/").rsplit("/", 1)
    staging = f"{parent}/_{uuid.uuid4().hex}-{name}"
    df.write.partitionBy(*partition_by).parquet(staging)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    target = hadoop(path)
    return bool(target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(hadoop(staging), target))

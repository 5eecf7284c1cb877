"""Reading the input tables of a data folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of the folder, e.g. ``requests`` from ``<data_dir>/requests.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def table_stream_path(data_dir: str, name: str) -> str:
    """A path the file stream source accepts for a table stored as a single Parquet file.

    The streaming file source lists a folder or a glob; a bracket glob matches exactly the one
    file, so the table can be replayed as a stream without copying it.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"

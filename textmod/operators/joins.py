"""Choosing a join by the measured size of its smaller side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000


def broadcast_if_small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``table`` marked for broadcasting if it has at most ``rows`` rows, else as it is, so that
    Spark shuffles both sides.  Pass a stored table of a few short columns: it is counted here."""
    return F.broadcast(table) if table.count() <= rows else table

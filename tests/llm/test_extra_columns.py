"""The filters that a corpus passes through keep every column of their input, whatever its name."""

import pytest
from pyspark.sql import functions as F

from textmod.llm import packing

NAMES = ["toxicity", "label", "y", "fold", "words", "at", "window", "text_key", "_key", "item", "f", "component_id", "_first", "_gone",
         "_again", "found", "piece", "length", "_length"]
PASSAGE = "one of the made up passages that stand in a benchmark item and in a document"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: odd texts, a copy, a benchmark passage, a repeated id and one without an id."""
    rows = [(1, "a plain text about the weather and the sea"), (2, "a plain text about the weather and the sea"), (3, PASSAGE),
            (4, None), (5, "token = 0123456789abcdef"), (5, "another text under an id that is taken"), (None, "no id at all here")]
    return spark.createDataFrame(rows, "doc_id long, text string").select("*", *[F.lit(n).alias(n) for n in NAMES])


def test_packing_ignores_other_columns(docs):
    assert packing.pack_table(docs).count() == docs.count()

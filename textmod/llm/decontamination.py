"""Documents that contain passages of benchmark items, by spaced-seed hashing.

A passage counts as contained if, of 13 consecutive words of the item, at least 11 stand at the same
places in the document.  Two fixed masks pick six of nine consecutive words each and ignore the
other three.  Wherever two of 13 words are changed, one of the masks still finds a place within the
13 words that avoids both, so looking up the masked hashes of every document place among those of
the items misses no such passage.  Around each hit the aligned words are then compared themselves.

Items of five to ten words are too short for that; they count as contained where all their words stand one
after another.

Three words are picked by both masks.  A first look-up by these alone rules out most places at the
cost of one short hash.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textmod.llm.words import text_key, window_hash, word_places, words_of
from textmod.operators.joins import broadcast_if_small
from textmod.session import stored
from textmod.tables import read_table

SPAN = 9
MASKS = [(0, 1, 2, 3, 5, 8), (0, 3, 4, 6, 7, 8)]
IN_BOTH = sorted(set(MASKS[0]) & set(MASKS[1]))
PASSAGE = 13
EQUAL = 11
#: The least words of an item: what is shorter stands in many texts by chance.
SHORTEST = 5
#: Items are looked up in blocks of about this many hashes, each of which is broadcast.
BLOCK_HASHES = 500_000


def _masked(places: DataFrame, words: str = "words") -> DataFrame:
    """``places`` once per mask, with the hash of the words that the mask picks as ``window``."""
    return places.withColumn("window", F.explode(F.array(*[window_hash(m, words, n) for n, m in enumerate(MASKS)])))


def _items(benchmark: DataFrame, item_id: str, text: str) -> DataFrame:
    """The distinct item texts: ``item, item_id, item_words``."""
    return stored(benchmark.where(F.col(text).isNotNull())
                  .groupBy(F.col(text).alias("_text")).agg(F.min(item_id).alias("item_id"))
                  .select(text_key(F.col("_text")).alias("item"), "item_id", words_of(F.col("_text")).alias("item_words")),
                  "benchmark-items")


def _blocks(items: DataFrame, hashes: int) -> list[DataFrame]:
    """The items, dealt into blocks that are small enough to broadcast."""
    blocks = -(-hashes // BLOCK_HASHES) or 1
    return [items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == b) for b in range(blocks)]


def _short_items(texts: DataFrame, items: DataFrame) -> list[DataFrame]:
    """Places at which all words of an item of SHORTEST to EQUAL - 1 words stand, found by its first words."""
    short = items.where(F.size("item_words").between(SHORTEST, EQUAL - 1))
    count, places = short.count(), word_places(texts, SHORTEST).withColumn("start", window_hash(range(SHORTEST)))
    whole = F.slice("words", F.col("at") + 1, F.size("item_words")) == F.col("item_words")
    return [places.join(F.broadcast(part.withColumn("at", F.lit(0)).withColumn("start", window_hash(range(SHORTEST), "item_words")).drop("at")), "start")
            .where(whole).select("text_key", "item_id", "at", (F.col("at") + F.size("item_words") - 1).alias("last"), F.size("item_words").alias("equal"))
            for part in (_blocks(short, count) if count else [])]


def _item_blocks(items: DataFrame) -> list[tuple[DataFrame, DataFrame, DataFrame]]:
    """The items in blocks: hashes of the words in both masks, the masked hashes, and the items' words."""
    parts = _blocks(items, len(MASKS) * (items.agg(F.sum(F.size("item_words"))).first()[0] or 0))
    places = [word_places(part, SPAN, "item_words").where("at is not null") for part in parts]
    return [(place.select(window_hash(IN_BOTH, "item_words").alias("core")).distinct(),
             _masked(place, "item_words").select("window", "item", F.col("at").alias("item_at")), part)
            for place, part in zip(places, parts)]


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text") -> DataFrame:
    """``text_key, item_id, first_word, last_word, equal_words`` per distinct text and item that
    share a passage: the words between which hits lie and the most equal words among 13 (or in a shorter item)."""
    texts = docs.select(text_key(F.col(text)).alias("text_key"), words_of(F.col(text)).alias("words"))
    all_items, reach = _items(benchmark, item_id, item_text), PASSAGE - SPAN
    same = {i: F.coalesce(F.get("words", F.greatest(F.col("at") + i, F.lit(-1)))
                          == F.get("item_words", F.greatest(F.col("item_at") + i, F.lit(-1))), F.lit(False)).cast("int")
            for i in range(-reach, PASSAGE)}
    equal = F.greatest(*[reduce(lambda a, b: a + b, [same[start + i] for i in range(PASSAGE)])
                         for start in range(-reach, 1)])
    places = word_places(texts, SPAN).withColumn("core", window_hash(IN_BOTH))
    found = [_masked(places.join(F.broadcast(cores), "core", "left_semi"))
             .join(F.broadcast(hashes), "window").join(F.broadcast(items), "item")  # blocks of bounded size
             .select("text_key", "item_id", "at", (F.col("at") + SPAN - 1).alias("last"), equal.alias("equal")).where(F.col("equal") >= EQUAL)
             for cores, hashes, items in _item_blocks(all_items)]
    return reduce(DataFrame.union, found + _short_items(texts, all_items)).groupBy("text_key", "item_id").agg(
        F.min("at").cast("long").alias("first_word"), F.max("last").cast("long").alias("last_word"),
        F.max("equal").alias("equal_words"))


def find_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, item_id, first_word, last_word, equal_words`` for each document and benchmark item
    (``item_id, text``) that share a passage.

    Of items with equal texts the smallest id stands for all.  Items of fewer than five
    words, null and empty texts match nothing.  Repeated rows and rows without an id get their own
    rows; an empty table on either side gives an empty result."""
    passages = stored(benchmark_passages(docs, benchmark, text), "benchmark-passages")
    return (docs.select(F.col(doc_id).alias("doc_id"), text_key(F.col(text)).alias("text_key"))
            .join(broadcast_if_small(passages), "text_key").drop("text_key"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without the rows whose text shares a passage with a benchmark item."""
    passages = stored(benchmark_passages(docs, benchmark, text).select(F.col("text_key").alias("_key")).distinct(),
                      "contaminated-texts")
    passages = broadcast_if_small(passages)
    return docs.join(passages, text_key(docs[text]) == passages["_key"], "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that shares a passage with an item of the benchmark."""
    return find_contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))

"""Abuse signals over requests: copy-paste campaigns, repeat offenders, quota breaches.

Every job reduces to the smallest key first (a user-day, a window-text pair) with map-side
partial aggregation, so a hot user, client or text never sends its raw rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textmod.functions.text import normalise_text
from textmod.operators.components import connected_components
from textmod.operators.requests import utc_day
from textmod.session import stored


def copy_campaigns(requests: DataFrame, k: int = 5, window: str = "1 hour") -> DataFrame:
    """(window, normalised text) pairs sent by at least ``k`` distinct users.  Input rows may
    repeat a request; each request_id counts once.

    A text with fewer than ``k`` rows in a window has fewer than ``k`` users there, and most texts are
    that rare.  So rows are counted first, by a short hash of window and text, and only the common
    texts are shuffled to be counted exactly.  Texts that share a hash are told apart there.

    A request's rows share one user, text and event time, so distinct requests are counted per
    (window, text, user) first and summed per (window, text), where distinct users are simply
    rows.  Both steps aggregate partially before their shuffle and no row is duplicated for a
    second distinct count; a hot text sends at most one row per user from each map task."""
    texts = _window_texts(requests, window).withColumn("_hash", F.xxhash64("window_start", "norm_text"))
    common = texts.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= k).select("_hash")
    common = stored(common, "common-texts")
    return _campaigns(_texts_per_user(texts.join(common, "_hash", "left_semi")), k)


def _window_texts(requests: DataFrame, window: str) -> DataFrame:
    """The requests that have a text, with ``norm_text`` and ``window_start``."""
    return (requests.withColumn("norm_text", normalise_text("text"))
            .where(F.col("norm_text").isNotNull())
            .withColumn("window_start", F.window("event_ts", window).start))


def _texts_per_user(texts: DataFrame) -> DataFrame:
    """``window_start, norm_text, user_id`` with ``_r``, the distinct requests."""
    return texts.groupBy("window_start", "norm_text", "user_id").agg(
        F.countDistinct("request_id").alias("_r"))


def _campaigns(per_user: DataFrame, k: int) -> DataFrame:
    g = per_user.groupBy("window_start", "norm_text").agg(
        F.count(F.lit(1)).alias("users"), F.sum("_r").alias("requests"))
    return g.where(F.col("users") >= k)


def campaign_members(requests: DataFrame, k: int = 5, window: str = "1 hour") -> DataFrame:
    """``user_id, norm_text``: who sent a text in a window where it was a copy campaign, once each."""
    per_user = stored(_texts_per_user(_window_texts(requests, window)), "texts-per-user")
    found = _campaigns(per_user, k).select("window_start", "norm_text")
    return per_user.join(found, ["window_start", "norm_text"]).select("user_id", "norm_text").distinct()


def _combinations(sets: DataFrame, m: int) -> DataFrame:
    """``head, key``: every choice of ``m`` elements of the sorted array ``items``, in order."""
    df = sets.select("head", F.col("items").alias("rest"), F.array().cast("array<string>").alias("key"))
    for _ in range(m):
        df = (df.select("head", "key", "rest", F.posexplode("rest").alias("at", "item"))
              .select("head", F.concat("key", F.array("item")).alias("key"),
                      F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest")))
    return df.select("head", "key")


def coordinated_accounts(members: DataFrame, m: int = 2, listed: int = 64) -> DataFrame:
    """Groups of users who took part in at least ``m`` common texts, directly or through others:
    ``user_id, group_id, texts`` from ``campaign_members``, for every user who is linked to another.

    The users of a text are never paired with each other.  All who share the same ``m`` texts are linked,
    so each is linked to the first of them; users with exactly the same texts are merged before.  That takes
    a row per choice of ``m`` texts, too many for a user of very many texts: those with more than
    ``listed`` are few, and their common texts with each other user are counted instead.  The links are
    the same either way."""
    members = stored(members.select("user_id", F.md5("norm_text").alias("item")), "campaign-members")
    texts = stored(members.groupBy("user_id").agg(F.count(F.lit(1)).alias("texts")).where(F.col("texts") >= m), "texts-by-user")

    few = members.join(texts.where(F.col("texts") <= listed), "user_id")
    sets = few.groupBy("user_id").agg(F.sort_array(F.collect_list("item")).alias("items"))
    sets = stored(sets, "text-sets")
    heads = sets.groupBy("items").agg(F.min("user_id").alias("head"))
    same = sets.join(heads, "items").select(F.col("user_id").alias("a"), F.col("head").alias("b"))
    keys = stored(_combinations(heads, m), "text-combinations")
    firsts = keys.groupBy("key").agg(F.min("head").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = keys.join(firsts, "key").select(F.col("head").alias("a"), F.col("first").alias("b"))

    many = members.join(texts.where(F.col("texts") > listed), "user_id").select(F.col("user_id").alias("a"), "item")
    counted = (many.join(members.withColumnRenamed("user_id", "b"), "item").where("a != b")
               .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= m).select("a", "b"))

    groups = connected_components(same.union(shared).union(counted))
    return groups.join(texts, groups["node"] == texts["user_id"]).select(
        "user_id", F.col("component").cast("string").alias("group_id"), "texts")


def repeat_offenders(decisions: DataFrame, min_blocks: int = 3, days: int = 7) -> DataFrame:
    """Users with at least ``min_blocks`` BLOCK decisions within ``days`` consecutive days, the
    first day they reached it and their count on that day.  One decision per request expected."""
    per_day = (decisions.where(F.col("verdict") == "BLOCK")
               .withColumn("day", utc_day("event_ts"))
               .groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("_b")))
    w = (Window.partitionBy("user_id").orderBy(F.unix_date("day"))
         .rangeBetween(-(days - 1), 0))
    rolled = per_day.withColumn("blocks", F.sum("_b").over(w)).where(F.col("blocks") >= min_blocks)
    return rolled.groupBy("user_id").agg(
        F.min("day").alias("first_day"), F.min_by("blocks", "day").cast("bigint").alias("blocks"))


def over_quota(requests: DataFrame, limit: int = 4) -> DataFrame:
    """(user, UTC day) pairs with more than ``limit`` distinct requests; copies count once."""
    per = (requests.select("user_id", "request_id", utc_day("event_ts").alias("day")).distinct()
           .groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("n")))
    return per.where(F.col("n") > limit)

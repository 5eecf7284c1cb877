"""Dawid-Skene: each item's true class and each annotator's confusion matrix, fitted jointly by
expectation maximisation over all votes.

The votes are cached by item.  The class prior is kept as one more annotator, who votes once on every item, so a
round needs a single shuffle: votes meet their annotators' parameters, windows over the items turn them into
posteriors, and these are summed per annotator into the next parameters.

A Spark job costs far more to start than a round over few votes takes, so a job runs several rounds.  It
notes how far posteriors moved in each of them; if an earlier one met the limit, the job's rounds up to that
one are run again from the parameters stored before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmod.session import new_work_dir

ROUNDS_PER_JOB = 4
VOTES_PER_TASK = 100_000
#: Parameters of up to so many annotators (some 40 MB) go to every executor; those of more are joined by a shuffle.
BROADCAST_ANNOTATORS = 100_000
PRIOR = "prior"


def _each(k: int, template: str) -> str:
    """The template once per class ``{c}``, joined by commas."""
    return ", ".join(template.format(c=c) for c in range(k))


def _votes(votes: DataFrame, k: int) -> DataFrame:
    """``item, annotator, label, sh0, ...`` (the item's vote shares), with the prior's votes."""
    shares = [F.avg((F.col("label") == c).cast("double")).alias(f"sh{c}") for c in range(k)]
    items = votes.groupBy("item").agg(*shares)
    named = votes.select("item", F.concat(F.lit("annotator "), F.coalesce(F.col("annotator").cast("string"), F.lit(""))).alias("annotator"),
                         F.col("label").cast("int").alias("label"))
    return named.join(items, "item").unionByName(items.withColumns({"annotator": F.lit(PRIOR), "label": F.lit(0)}))


def _posteriors(votes: DataFrame, params: DataFrame, k: int) -> DataFrame:
    """The votes with their item's posteriors under the parameters ``now`` (``t0``, ...) and the largest
    ``change`` since those under ``before``, or since the vote shares where there are none."""
    logs = [f"sum({p}[{c * k} + label]) over (partition by item) as {p}{c}" for p in ("now", "before") for c in range(k)]
    weights = [f"exp({p}{c} - greatest({_each(k, p + '{c}')})) as {p[0]}{c}" for p in ("now", "before") for c in range(k)]
    totals = {p: " + ".join(f"{p}{c}" for c in range(k)) for p in "nb"}
    moved = _each(k, f"abs(n{{c}} / ({totals['n']}) - coalesce(b{{c}} / ({totals['b']}), sh{{c}}))")
    return (votes.join(params, "annotator").selectExpr("*", *logs).selectExpr("*", *weights)
            .selectExpr("item", "annotator", "label", "now", "changes", *[f"n{c} / ({totals['n']}) as t{c}" for c in range(k)],
                        f"greatest({moved}) as change"))


def _parameters(votes: DataFrame, k: int, smoothing: float) -> DataFrame:
    """Parameters from the posteriors ``t0``, ...: per annotator the log confusion entries ``now``, those
    ``before``, and the ``changes`` of all rounds of the job.  For the prior, ``now[c * k]`` is the log prior of
    class ``c``."""
    sums = [f"sum(if(label = {seen}, t{c}, 0D)) as s{c}_{seen}" for c in range(k) for seen in range(k)]
    counts = votes.groupBy("annotator").agg(*map(F.expr, sums), F.expr("any_value(now) as before"), F.expr("any_value(changes) as changes"),
                                            F.max("change").alias("change"))
    of_prior = " + ".join(f"s{c}_0" for c in range(k))
    entries = []
    for c in range(k):
        of_class = " + ".join(f"s{c}_{seen}" for seen in range(k))
        total = f"(if(annotator = '{PRIOR}', {of_prior}, {of_class}) + {k * smoothing}D)"
        entries += [f"ln((s{c}_{seen} + {smoothing}D) / {total})" for seen in range(k)]
    return counts.selectExpr("annotator", f"array({', '.join(entries)}) as now", "before", "array_append(changes, change) as changes")


def fit_dawid_skene(votes: DataFrame, k: int = 3, smoothing: float = 0.01, tol: float = 1e-6,
                    max_rounds: int = 200) -> tuple[DataFrame, int]:
    """``votes``: columns item, annotator, label (0..k-1), one row per vote; votes without an annotator count as those
    of one more.  Returns the final posteriors (item, t0..t{k-1}) and the number of rounds run; without votes there
    are none."""
    spark, no_array = votes.sparkSession, F.lit(None).cast("array<double>")
    everything = _votes(votes, k)
    v = everything.repartition(1 + votes.count() // VOTES_PER_TASK, "item").sortWithinPartitions("item").cache()
    small = v.select("annotator").distinct().count() <= BROADCAST_ANNOTATORS
    base = new_work_dir(spark, "dawid-skene")

    def stored_after(params: DataFrame, rounds: int, name: str) -> DataFrame:
        """The parameters after some more rounds, written and read back."""
        params = params.withColumn("changes", F.array().cast("array<double>"))
        for _ in range(rounds):
            params = _parameters(_posteriors(v, F.broadcast(params) if small else params, k), k, smoothing)
        params.write.parquet(f"{base}/{name}")
        return spark.read.schema(params.schema).parquet(f"{base}/{name}")

    start = v.select("*", *[F.col(f"sh{c}").alias(f"t{c}") for c in range(k)], no_array.alias("now"), no_array.alias("changes"),
                     F.lit(None).cast("double").alias("change"))
    params, done, met = stored_after(_parameters(start, k, smoothing), 0, "round-0"), 0, None
    while met is None and done < max_rounds:
        more = min(ROUNDS_PER_JOB, max_rounds - done)
        following = stored_after(params, more, f"round-{done + more}")
        prior = following.where(F.col("annotator") == PRIOR).first()
        if prior is None:
            break
        met = next((n for n, change in enumerate(prior["changes"], 1) if change <= tol), None)
        if met not in (None, more):
            following = stored_after(params, met, f"round-{done + met}")
        params, done = following, done + (met or more)
    last = params.select("annotator", F.col("before" if done else "now").alias("now"), no_array.alias("before"), "changes")
    final = _posteriors(v, last, k)
    return final.where(F.col("annotator") == PRIOR).select("item", *[f"t{c}" for c in range(k)]), done


def _most_likely(classes: list[str]) -> Column:
    """The class of the largest posterior, ties to the earlier class."""
    posteriors = [F.col(f"t{c}") for c in range(len(classes))]
    return F.element_at(F.array(*map(F.lit, classes)), F.array_position(F.array(*posteriors), F.greatest(*posteriors)).cast("int"))


def dawid_skene_labels(votes: DataFrame, classes: list[str], **kw) -> DataFrame:
    """Posterior of each class per item and the most likely class (ties to the earlier class)."""
    post, _ = fit_dawid_skene(votes, len(classes), **kw)
    return post.select("item", *[F.col(f"t{j}").alias(f"p_{c}") for j, c in enumerate(classes)], _most_likely(classes).alias("label"))

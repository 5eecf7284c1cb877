"""Review deadlines while requests and reviewers' decisions arrive.

Both streams meet in a state that holds the requests that wait, and decisions that came in before their
request did.  What happens to a request goes to the sink, so a waiting request costs a few bytes
of state until it is decided or its time is up, and nothing afterwards.  Requests are spread over a fixed number of
states by their id, as a call of the state function costs far more than a row in it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from textmod.operators.reviews import DECISIVE
from textmod.streaming.service import decide_stream

WAITS = "request_id bigint, arrival_us bigint, waiting boolean, client_id bigint, top_score double"
#: The requests that wait, and the decisions on requests that are not known yet.
STATE = "waiting array<bigint>, arrival_us array<bigint>, decided array<bigint>, decided_us array<bigint>"
STATES = 256


def _follow(limit_us: int) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """The state function: reports requests when they start to wait and when they are decided in time."""
    def follow(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        waiting, arrival_us, early, early_us = state.get if state.exists else ([], [], [], [])
        arrivals, decided, first = dict(zip(waiting, arrival_us)), {}, {}
        for request, us in zip(early, early_us):
            decided.setdefault(request, set()).add(us)
        touched = set()
        for rows in batches:  # ids are text, see review_waits
            for request, us, decision, *row in zip(*(rows[c].tolist() for c in ("request_id", "us", "decision", "client_id", "top_score"))):
                request = None if request is None else int(request)
                touched.add(request)
                if decision:
                    decided.setdefault(request, set()).add(us)
                elif request not in arrivals and (request not in first or us < first[request][0]):
                    first[request] = (us, *row)
        found = []
        for request in touched:
            new = first.get(request)
            arrival = new[0] if new else arrivals.get(request)
            if arrival is None:
                continue  # requests that arrived before these decisions may still be on their way
            in_time = any(arrival <= us <= arrival + limit_us for us in decided.pop(request, ()))
            if in_time:
                arrivals.pop(request, None)
            else:
                arrivals[request] = arrival
            if in_time or new:
                client, score = new[1:] if new else (None, None)
                found.append((request, arrival, not in_time, None if client is None else int(client), score))

        now = state.getCurrentWatermarkMs()
        arrivals = {r: us for r, us in arrivals.items() if (us + limit_us) // 1000 + 1 > now}
        decided = [(r, us) for r, times in decided.items() for us in sorted(times) if us // 1000 + 1 > now]
        if arrivals or decided:
            state.update((list(arrivals), list(arrivals.values()), [r for r, _ in decided], [us for _, us in decided]))
            state.setTimeoutTimestamp(min([us + limit_us for us in arrivals.values()] + [us for _, us in decided]) // 1000 + 1)
        elif state.exists:
            state.remove()
        if found:
            request, arrival, waits, client, score = zip(*found)
            yield pd.DataFrame({"request_id": pd.array(request, "Int64"), "arrival_us": arrival, "waiting": waits,
                                "client_id": pd.array(client, "Int64"), "top_score": pd.Series(score, dtype=float)})

    return follow


def review_waits(requests: DataFrame, actions: DataFrame, model_scores: DataFrame, limit_hours: int = 24,
                 delay: str = "1 minute", **kw) -> DataFrame:
    """Follows each request whose verdict is REVIEW from its arrival to the first approve or remove within
    ``limit_hours``: a row when it starts to wait, and one when it is decided in time.

    ``requests`` arrive in order of ``ingest_ts`` and ``actions`` of ``acted_at``; either stream may run ahead of the other.
    ``delay`` keeps rows with the same time as the last ones before them from counting as late.  State goes once a
    request is decided, or once both streams have passed its deadline.  Write the rows with ``run_changes`` and read them with ``overdue_reviews``."""
    # Ids travel as text: pandas would turn a column of numbers and nulls into floats.
    queued = decide_stream(requests.withWatermark("ingest_ts", delay), model_scores, **kw).where("verdict = 'REVIEW'")
    decisions = actions.withWatermark("acted_at", delay).where(F.col("action").isin(DECISIVE))
    request = F.col("request_id").cast("string").alias("request_id")
    events = queued.select(request, F.col("ingest_ts").alias("ts"), F.unix_micros("ingest_ts").alias("us"),
                           F.lit(False).alias("decision"), F.col("client_id").cast("string"), "top_score").unionByName(
        decisions.select(request, F.col("acted_at").alias("ts"), F.unix_micros("acted_at").alias("us"),
                         F.lit(True).alias("decision")), allowMissingColumns=True)
    return events.withColumn("state", F.pmod(F.xxhash64("request_id"), F.lit(STATES))).groupBy("state").applyInPandasWithState(
        _follow(limit_hours * 3_600_000_000), WAITS, STATE, "update", GroupStateTimeout.EventTimeTimeout)


def overdue_reviews(spark: SparkSession, sink: str, now_us: int | None, limit_hours: int = 24) -> DataFrame:
    """The requests that no reviewer decided in time, as of ``now_us`` (microseconds since 1970; null: none are), among those that
    ``review_waits`` wrote to ``sink``.

    A request that is sent again after its state is gone starts to wait anew; only its first arrival counts."""
    # Of equal arrivals the decided one is the smallest, as false sorts before true.
    first = F.min(F.struct("arrival_us", "waiting", "client_id", "top_score")).alias("r")
    due = F.col("r.arrival_us") + F.lit(limit_hours * 3_600_000_000)
    return (spark.read.parquet(sink).groupBy("request_id").agg(first)
            .where(F.col("r.waiting") & (due <= F.lit(now_us).cast("bigint")))
            .select("request_id", "r.client_id", F.timestamp_micros("r.arrival_us").alias("arrival_ts"),
                    F.timestamp_micros(due).alias("due_ts"), "r.top_score"))

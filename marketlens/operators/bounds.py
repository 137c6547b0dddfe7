"""How far chance alone moves the delivery scorecard's figures.

A bootstrap replica counts every order a random number of times, drawn from the Poisson
distribution with mean 1. Only few orders differ in what the scorecard sees of them, and
the draws of n equal orders add up to one draw with mean n. So orders are first counted by
that, and the replicas cost the same however many orders there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numeric import safe_divide
from marketlens.operators.delivery import LATE, SCORECARD_COLUMNS, weighted_orders

REPLICAS = 2_000

#: Quantiles of the replicas that bound a figure: 95% of them lie between.
LEVELS = (0.025, 0.975)

_WEIGHTS = ["fact_rows", "scored_rows", "score_sum", "carrier_rows", "carrier_sum"]
_SUMS = [f"{w}_{status}" for status in ("late", "on_time") for w in _WEIGHTS]


def order_profiles(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """How many classified orders look alike to the scorecard: late, the weights, n."""
    known = F.col("day_delivered_carrier").isNotNull()
    carrier = {
        "carrier_rows": F.when(known, F.col("fact_rows")).otherwise(0),
        "carrier_sum": F.when(known, F.col("fact_rows") * F.col("day_delivered_carrier")).otherwise(0),
    }
    weighted = weighted_orders(orders, None, reviews).where("status IS NOT NULL").withColumns(carrier)
    return weighted.groupBy((F.col("status") == LATE).alias("late"), *_WEIGHTS).agg(F.count("*").alias("n"))


def _replica_sums(profiles: DataFrame, replicas: int) -> DataFrame:
    """The scorecard's sums in every replica; replica 0 is the data itself.

    A profile's draws follow from its own values, so the same orders give the same
    replicas however they are spread over tasks.
    """

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(_SUMS), replicas + 1), np.int64)
        for batch in batches:
            table = batch.to_pydict()
            values = np.array([table[w] for w in _WEIGHTS], np.int64)
            for k, (seed, late, n) in enumerate(zip(table["seed"], table["late"], table["n"])):
                times = np.append(n, np.random.default_rng(seed % 2**64).poisson(n, replicas))
                first = 0 if late else len(_WEIGHTS)
                sums[first : first + len(_WEIGHTS)] += values[:, k, None] * times
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(replicas + 1)), *map(pa.array, sums)], ["replica", *_SUMS])

    seeded = profiles.withColumn("seed", F.xxhash64("late", *_WEIGHTS))
    drawn = seeded.mapInArrow(draw, ", ".join(f"{c} long" for c in ["replica", *_SUMS]))
    return drawn.groupBy("replica").agg(*(F.sum(c).alias(c) for c in _SUMS))


def delivery_scorecard_bounds(orders: DataFrame, reviews: DataFrame, replicas: int = REPLICAS) -> DataFrame:
    """Each scorecard figure, unrounded, with the bounds that 95% of ``replicas`` keep: figure, value, low, high.

    An order is drawn together with its reviews. Replicas in which a figure can't be
    calculated are left out for it, and a figure that is null has null bounds.
    """
    c = F.col
    mean = {
        f"avg_{name}_{status}": safe_divide(c(f"{total}_{status}"), c(f"{rows}_{status}"))
        for name, total, rows in (("review", "score_sum", "scored_rows"), ("days", "carrier_sum", "carrier_rows"))
        for status in ("late", "on_time")
    }
    figures = mean | {
        "nb_late": c("fact_rows_late").cast("double"),
        "nb_on_time": c("fact_rows_on_time").cast("double"),
        "pct_late": safe_divide(c("fact_rows_late"), c("fact_rows_late") + c("fact_rows_on_time")) * 100,
        "review_change_pct": safe_divide(mean["avg_review_late"], mean["avg_review_on_time"]) * 100 - 100,
        "days_change_pct": safe_divide(mean["avg_days_late"], mean["avg_days_on_time"]) * 100 - 100,
    }
    spark = orders.sparkSession
    # Without classified orders there may be no task that draws; the figures are then those of zero sums.
    nothing = spark.range(1).select(F.lit(0).cast("long").alias("replica"), *(F.lit(0).cast("long").alias(s) for s in _SUMS))
    sums = _replica_sums(order_profiles(orders, reviews), replicas).unionByName(nothing).groupBy("replica").agg(*(F.sum(s).alias(s) for s in _SUMS))
    listed = F.array(*(F.struct(F.lit(name).alias("figure"), figures[name].alias("x")) for name in SCORECARD_COLUMNS))
    each = sums.select("replica", F.explode(listed).alias("f")).select("replica", "f.*")
    value = F.max(F.when(c("replica") == 0, c("x")))
    bounds = F.percentile(F.when(c("replica") > 0, c("x")), F.array(*map(F.lit, LEVELS)))
    found = each.groupBy("figure").agg(value.alias("value"), bounds.alias("bounds"))
    low, high = (F.when(c("value").isNotNull(), F.coalesce(F.get("bounds", F.lit(k)), c("value"))) for k in (0, 1))
    return found.select("figure", "value", low.alias("low"), high.alias("high"))

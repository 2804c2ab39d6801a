"""Calibrate scores to event probabilities with exact isotonic regression."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarefold.functions.columns import columns
from rarefold.operators.joins import null_safe_join
from rarefold.operators.ranges import with_range_no
from rarefold.runtime.scratch import materialize, release
from rarefold.runtime.shipping import ship_package
from rarefold.runtime.sizing import materialize_for_join


def calibrate(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return `cases`, `events` and the fitted `probability` per group and distinct `score`.

    The fit is non-decreasing in the score and minimizes squared error. Pool adjacent violators
    (PAVA) gives the same result in any merge order, so each score range is pooled in its own task
    and only the resulting pools are merged. Their event rates are distinct fractions, so n cases
    produce at most about n^(2/3) pools.
    """
    ship_package(scored.sparkSession)
    counts = scored.groupBy(*columns(by), "score").agg(
        F.count("*").alias("cases"), F.count_if(F.col("is_event") == 1).alias("events")
    )
    counts = materialize(counts, "score-tallies")
    bucketed = with_range_no(counts, ["score"], "range_no")
    local_fit = materialize(_assign_pools(bucketed, [*by, "range_no"]), "score-pools")
    release(counts)
    pools = local_fit.groupBy(*columns(by), F.col("pool").alias("score")).agg(
        *(F.sum(name).alias(name) for name in ("cases", "events"))
    )
    global_fit = _assign_pools(pools, by).select(
        *columns(by), F.col("score").alias("pool"), "probability"
    )
    return null_safe_join(
        local_fit.drop("probability"), materialize_for_join(global_fit), [*by, "pool"]
    ).select(*columns(by), "score", "cases", "events", "probability")


def _assign_pools(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each row's `pool`, identified by its lowest score, and that pool's event rate."""
    schema = counts.withColumns(
        {"pool": F.col("score"), "probability": F.lit(0.0)}
    ).schema
    return counts.groupBy(*columns(by)).applyInArrow(
        _pool_adjacent_violators, schema.toNullable()
    )


def _pool_adjacent_violators(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("score")
    pools: list[tuple[int, int, int]] = []
    counts = zip(rows["cases"].to_pylist(), rows["events"].to_pylist(), strict=True)
    for start, (cases, events) in enumerate(counts):
        while pools and pools[-1][2] * cases >= events * pools[-1][1]:
            start, prev_cases, prev_events = pools.pop()
            cases = cases + prev_cases
            events = events + prev_events
        pools.append((start, cases, events))
    starts, cases, events = np.array(pools).T
    lengths = np.diff(starts, append=len(rows))
    rows = rows.append_column("pool", rows["score"].take(starts.repeat(lengths)))
    return rows.append_column("probability", [(events / cases).repeat(lengths)])

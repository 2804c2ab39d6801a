"""Exact ranks and running sums over groups of any size.

A window over a whole group runs in a single task. To avoid that, the sort order is split into
ranges, each range is ranked independently, and a small table of range totals supplies the offsets.

Rows are sorted ascending by `order_by`, nulls first. Negate a numeric column to rank descending.
The input is scanned several times, so materialize it first if it is expensive or nondeterministic.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rarefold.functions.columns import column, columns, quoted
from rarefold.operators.joins import null_safe_join
from rarefold.operators.ranges import with_range_no
from rarefold.runtime.sizing import materialize_for_join

RANGE = "_range"
ROWS = "_rows"


def running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str] = (),
    sums: Sequence[str] = (),
    range_no: Column | None = None,
    up_to: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Add a 1-based `rank`, the group size `n`, and `cum_<c>` and `total_<c>` for each of `sums`.

    `order_by` should be unique within each group, and the `sums` columns must not be null.
    If the sort key distribution is known, skip sampling by passing `range_no`, an integer that
    is non-decreasing in sort order. `up_to` maps a group's size to the maximum rank to return;
    ranges beyond that rank are pruned before the shuffle.
    """
    bucketed_df = _with_range_id(df, order_by, range_no)
    offsets_df = materialize_for_join(
        _compute_range_offsets(_aggregate_by_range(bucketed_df, by, sums), by, sums)
    )
    if up_to:
        leading_ranges_df = offsets_df.filter(
            _preceding_total(ROWS) < up_to(F.col("n"))
        )
        bucketed_df = null_safe_join(
            bucketed_df, leading_ranges_df, [*by, RANGE], "left_semi"
        )
    range_window = _cumulative_window(order_by, by)
    ranked_df = bucketed_df.withColumns(
        {"rank": F.row_number().over(range_window)}
        | {f"cum_{name}": F.sum(column(name)).over(range_window) for name in sums}
    )
    ranked_df = null_safe_join(ranked_df, offsets_df, [*by, RANGE])
    ranked_df = _add_range_offsets(
        ranked_df.withColumn("rank", F.col("rank") + _preceding_total(ROWS)), sums
    )
    return ranked_df.filter(F.col("rank") <= up_to(F.col("n"))) if up_to else ranked_df


def totals_at_ranks(
    df: DataFrame,
    order_by: Sequence[str],
    targets: Callable[[Column], Column],
    by: Sequence[str] = (),
    sums: Sequence[str] = (),
    range_no: Column | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Compute `running_totals` at a few target ranks, shuffling only the ranges that contain them.

    `targets` maps a group's size to an array of structs with a `rank` field. The result has one
    row per group and target: `by`, `order_by`, the target's fields, `n` and the sums. Rows tied on
    `order_by` are aggregated before the shuffle, and the running sums include all of them.
    Pass precomputed `ROWS` and sums per group and `RANGE` as `counted` to save a scan.
    """
    required_cols = [
        name for name in (*by, *order_by, *sums, RANGE) if name in df.columns
    ]
    bucketed_df = _with_range_id(df.select(*columns(required_cols)), order_by, range_no)
    rank_in_range = F.col("rank") - _preceding_total(ROWS)
    targets_df = materialize_for_join(
        _compute_range_offsets(
            _aggregate_by_range(bucketed_df, by, sums) if counted is None else counted,
            by,
            sums,
        )
        .select("*", F.inline(targets(F.col("n"))))
        .filter(rank_in_range.between(1, F.col(ROWS)))
        .drop(ROWS)
    )
    range_window = _cumulative_window(order_by, by)
    cumulative_df = (
        null_safe_join(bucketed_df, targets_df, [*by, RANGE], "left_semi")
        .groupBy(*columns([*by, RANGE, *order_by]))
        .agg(*_count_and_sum_aggs(sums))
        .withColumns(
            {
                f"cum_{name}": F.sum(column(name)).over(range_window)
                for name in [ROWS, *sums]
            }
        )
    )
    last_tied_rank = F.col(f"cum_{ROWS}")
    matched_df = null_safe_join(cumulative_df, targets_df, [*by, RANGE]).filter(
        rank_in_range.between(last_tied_rank - F.col(ROWS) + 1, last_tied_rank)
    )
    return _add_range_offsets(matched_df, sums).drop(f"cum_{ROWS}", *sums)


def renumber(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Assign consecutive row numbers, starting at 1, to `output_col`."""
    sort_keys = [f"_key_{index}" for index in range(len(order_by))]
    packed_df = df.select(*columns(order_by), F.struct("*")).toDF(*sort_keys, "_row")
    numbered_row = F.col("_row").withField(quoted(output_col), F.col("rank"))
    return (
        running_totals(packed_df, sort_keys)
        .select(numbered_row.alias("_row"))
        .select("_row.*")
    )


def _with_range_id(
    df: DataFrame, order_by: Sequence[str], range_no: Column | None
) -> DataFrame:
    if conflicting_cols := {"rank", "n"}.intersection(df.columns):
        raise ValueError(
            f"Rename the columns {sorted(conflicting_cols)}; ranking adds its own of those names"
        )
    if range_no is None:
        return with_range_no(df, order_by, RANGE)
    return df.withColumn(RANGE, range_no)


def _aggregate_by_range(
    df: DataFrame, by: Sequence[str], sums: Sequence[str]
) -> DataFrame:
    return df.groupBy(*columns(by), RANGE).agg(*_count_and_sum_aggs(sums))


def _compute_range_offsets(
    range_totals_df: DataFrame, by: Sequence[str], sums: Sequence[str]
) -> DataFrame:
    """Return the row count, preceding-range totals and group totals for each group and range."""
    # These windows process only one row per range, regardless of group size.
    base_window = Window.partitionBy(*columns(by)).orderBy(RANGE)
    preceding_window = base_window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = base_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return range_totals_df.select(
        *columns([*by, RANGE, ROWS]),
        *(
            F.coalesce(F.sum(column(name)).over(preceding_window), F.lit(0)).alias(
                f"_before_{name}"
            )
            for name in [ROWS, *sums]
        ),
        F.sum(ROWS).over(group_window).alias("n"),
        *(
            F.sum(column(name)).over(group_window).alias(f"total_{name}")
            for name in sums
        ),
    )


def _count_and_sum_aggs(sums: Sequence[str]) -> list[Column]:
    return [
        F.count("*").alias(ROWS),
        *(F.sum(column(name)).alias(name) for name in sums),
    ]


def _cumulative_window(order_by: Sequence[str], by: Sequence[str]) -> WindowSpec:
    range_window = Window.partitionBy(*columns(by), RANGE).orderBy(*columns(order_by))
    return range_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_total(name: str) -> Column:
    return column(f"_before_{name}")


def _add_range_offsets(df: DataFrame, sums: Sequence[str]) -> DataFrame:
    """Convert per-range running sums to per-group running sums and drop the helper columns."""
    group_sums = {
        f"cum_{name}": column(f"cum_{name}") + _preceding_total(name) for name in sums
    }
    return df.withColumns(group_sums).drop(
        RANGE, ROWS, *map(_preceding_total, [ROWS, *sums])
    )

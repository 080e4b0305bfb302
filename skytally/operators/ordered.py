"""Window functions for groups that may be too large for one task.

A standard window sorts an entire group in one task. Here each group is range-partitioned into slices
by its order column. Each slice is aggregated to one summary row, a window over the summaries computes
the cross-slice state, and that state is unioned into each slice as an extra row. Results are exact
for any slicing.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.columns import ColumnOrName, as_column, all_not_null

SLICE_S = 6 * 3600


def time_slice(seconds: ColumnOrName = "time") -> Column:
    """Return a time-based slice id. With at most one row per second, a slice has at most `SLICE_S` rows."""
    return F.floor(as_column(seconds) / SLICE_S)


def magnitude_slice(value: ColumnOrName) -> Column:
    """Return a log-scale slice id for numbers of unknown range. Slices are 0.0005 wide at 1 and 2.4 at 10,000."""
    return F.floor(
        F.signum(value) * F.log1p(F.abs(as_column(value).cast("double"))) * 4096
    )


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    slice_id: Column,
    following: bool = False,
) -> DataFrame:
    """Add the preceding row as the struct ``previous`` and, if `following` is set, the following row as ``next``.

    `order_col` must be unique within a group, and `slice_id` must be non-decreasing in that order.
    """
    row_struct = F.struct(
        order_col, *(name for name in df.columns if name not in (*keys, order_col))
    )
    packed = df.select(*keys, slice_id.alias("_slice"), row_struct.alias("_row"))

    cross_slice_window = Window.partitionBy(*keys).orderBy("_slice")
    boundary_exprs = [F.lag(F.max("_row")).over(cross_slice_window)]
    if following:
        boundary_exprs.append(F.lead(F.min("_row")).over(cross_slice_window))
    summaries = packed.groupBy(*keys, "_slice").agg(
        F.array(*boundary_exprs).alias("_row")
    )
    boundary_rows = summaries.withColumn("_row", F.explode("_row")).filter(
        all_not_null("_row")
    )

    slice_window = Window.partitionBy(*keys, "_slice").orderBy("_row")
    neighbour_cols = {"previous": F.lag("_row").over(slice_window)}
    if following:
        neighbour_cols["next"] = F.lead("_row").over(slice_window)
    combined = packed.withColumn("_own", F.lit(True)).unionByName(
        boundary_rows, allowMissingColumns=True
    )
    return (
        combined.withColumns(neighbour_cols)
        .filter("_own")
        .select(*keys, "_row.*", *neighbour_cols)
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    slice_id: Column,
    running_cols: Mapping[str, str],
    total_cols: Mapping[str, str] | None = None,
    combine: Callable[[ColumnOrName], Column] = F.sum,
) -> DataFrame:
    """Add per-group aggregates up to and including each row (`running_cols`) or over all rows (`total_cols`).

    Both map output column names to input columns. `combine` must give the same result over partial
    aggregates as over rows: sum, min or max. `order_col` must be unique and non-null within a group, and
    `slice_id` must be non-decreasing in that order.
    """
    total_cols = total_cols or {}
    sliced = df.withColumn("_slice", slice_id)
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_rows = sliced.groupBy(*keys, "_slice").agg(
        *(
            combine(combine(source)).over(preceding_window).alias(name)
            for name, source in running_cols.items()
        ),
        *(
            combine(combine(source)).over(group_window).alias(name)
            for name, source in total_cols.items()
        ),
    )
    data_rows = sliced.withColumns(
        {name: F.col(source) for name, source in running_cols.items()}
    )

    # A carry row has a null order column, so it sorts first in its slice.
    slice_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    aggregate_cols = {
        name: combine(name).over(slice_window) for name in (*running_cols, *total_cols)
    }
    combined = data_rows.unionByName(carry_rows, allowMissingColumns=True)
    return (
        combined.withColumns(aggregate_cols)
        .filter(all_not_null(order_col))
        .drop("_slice")
    )


def join_as_of(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    order_col: str,
    slice_id: Column,
    value_col: str,
) -> DataFrame:
    """Add `value_col` from the group's latest `right` row at or before each `left` row.

    Ties resolve to the greatest value. Both sides are unioned and sorted by `order_col`, which avoids a
    range join. `left` is read twice.
    """
    join_keys = [*keys, order_col]
    right_values = right.select(
        *join_keys, F.struct(order_col, value_col).alias("_fact")
    )
    timeline = right_values.unionByName(
        left.select(join_keys), allowMissingColumns=True
    ).filter(all_not_null(*join_keys))
    deduplicated = timeline.groupBy(join_keys).agg(F.max("_fact").alias("_fact"))
    forward_filled = with_running_aggregates(
        deduplicated, keys, order_col, slice_id, {"_latest": "_fact"}, combine=F.max
    )
    return left.join(
        forward_filled.select(*join_keys, F.col("_latest")[value_col].alias(value_col)),
        join_keys,
        "left",
    )


def compute_cumulative_counts(
    df: DataFrame, keys: Sequence[str], value_col: str, **conditions: Column
) -> DataFrame:
    """Return cumulative counts per group and distinct non-null `value_col`, for exact ranks and percentiles.

    ``equal`` counts rows with the value and ``up_to`` counts rows at or below it, out of the group's ``total``.
    Each of `conditions` adds a column counting its matches among the ``up_to`` rows.
    """
    conditional_counts = (
        F.count_if(condition).alias(f"_{name}")
        for name, condition in conditions.items()
    )
    counts = (
        df.filter(all_not_null(value_col))
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("equal"), *conditional_counts)
    )
    source_cols = {name: f"_{name}" for name in conditions}
    cumulative_counts = with_running_aggregates(
        counts,
        keys,
        value_col,
        magnitude_slice(value_col),
        {"up_to": "equal", **source_cols},
        {"total": "equal"},
    )
    return cumulative_counts.drop(*source_cols.values())


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate `compute_cumulative_counts` output to the nearest-rank percentile.

    This is the smallest value with at least `percent` percent of the rows at or below it.
    """
    return F.min(
        F.when(F.col("up_to") * 100 >= F.col("total") * percent, F.col(value_col))
    )


def median(value_col: str) -> Column:
    """Aggregate `compute_cumulative_counts` output to its middle value, or the mean of the middle two."""
    upper_median = F.min(F.when(F.col("up_to") * 2 > F.col("total"), F.col(value_col)))
    return (percentile(value_col, 50) + upper_median) / 2

"""Reconcile row counts from the dumps to the flight table to find where rows were lost or duplicated.

A *report* is keyed by flight and time; rows missing either are grouped under a single null key. Counts are
compared per report, so a lost row cannot mask a duplicate of another report.
"""

from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.columns import all_not_null
from skytally.operators.records import lines_to_positions, records_to_positions
from skytally.workspace import materialize

STAGES = ("dump", "snapshot", "topic", "table")
_REPORT_KEYS = ("aircraft_id", "time")
_COUNT_COLUMNS = [f"{stage}_rows" for stage in STAGES]


def count_reports_by_stage(
    polls: DataFrame, lines: DataFrame, records: DataFrame, positions: DataFrame
) -> DataFrame:
    """Return each report's earliest poll time and its row count at every stage."""
    polled = polls.select(
        F.lower("id").alias("aircraft_id"), F.col("time").cast("double"), "polled_at"
    )
    stored = positions.withColumn("aircraft_id", F.lower("aircraft_id"))
    downstream_dfs = (
        lines_to_positions(lines, "line", fields=_REPORT_KEYS),
        records_to_positions(records, fields=_REPORT_KEYS),
        stored,
    )
    stage_dfs = [
        polled,
        *(
            df.select(*_REPORT_KEYS, F.lit(None).cast("timestamp").alias("polled_at"))
            for df in downstream_dfs
        ),
    ]
    normalized_columns = [
        F.when(all_not_null(*_REPORT_KEYS), F.col(name)).alias(name)
        for name in polled.columns
    ]
    labelled_dfs = (
        df.select(*normalized_columns, F.lit(column).alias("counts_as"))
        for column, df in zip(_COUNT_COLUMNS, stage_dfs)
    )
    count_exprs = (
        F.count_if(F.col("counts_as") == column).alias(column)
        for column in _COUNT_COLUMNS
    )
    return (
        reduce(DataFrame.union, labelled_dfs)
        .groupBy(*_REPORT_KEYS)
        .agg(F.min("polled_at").alias("polled_at"), *count_exprs)
    )


def reconcile_stages(
    polls: DataFrame,
    lines: DataFrame,
    records: DataFrame,
    positions: DataFrame,
    mismatch_folder: str,
) -> DataFrame:
    """Return each poll's row count at every stage, and the rows lost and added relative to the previous stage.

    Reports with mismatched counts are written to the new `mismatch_folder`. Reports that are absent from the dumps
    or have a null key are aggregated under a null poll time.
    """
    reports = materialize(count_reports_by_stage(polls, lines, records, positions))
    reports.filter(
        F.least(*_COUNT_COLUMNS) != F.greatest(*_COUNT_COLUMNS)
    ).write.parquet(mismatch_folder)
    agg_exprs = [F.sum(column).alias(column) for column in _COUNT_COLUMNS]
    for previous_stage, stage in pairwise(STAGES):
        row_delta = F.col(f"{stage}_rows") - F.col(f"{previous_stage}_rows")
        agg_exprs += [F.sum(F.greatest(-row_delta, F.lit(0))).alias(f"{stage}_lost")]
        agg_exprs += [F.sum(F.greatest(row_delta, F.lit(0))).alias(f"{stage}_extra")]
    return reports.groupBy("polled_at").agg(*agg_exprs)

"""Per-key running aggregates that avoid sorting an entire key in one task.

A regular window sends all rows of a key to one task. Here each key's rows are split into ordered range buckets
(``_band``). Each bucket is reduced to one partial aggregate, and only those partials are combined to compute what
precedes and follows each bucket. That carry row is then placed at the start of its bucket, where a window over
the bucket alone produces the final result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.operators.columns import union_all
from tillhouse.operators.skew import Salting
from tillhouse.runtime import checkpoint_rows

# Numeric values are bucketed on a log scale, with each bucket under one percent wide.
_BANDS_PER_LOG_UNIT = 128
_BANDS_PER_TASK = 2
# High enough that a hash bucket of regular keys stays well below the hot-key threshold.
_BUCKETS_PER_TASK = 32
# Spark sizes tasks by shuffle bytes, so use twice the partitions for rows that double after the shuffle.
_EXPANSION_ROOM = 2


@dataclass(frozen=True)
class Measure:
    """An aggregation of ``value``. ``aggregate`` must be able to merge its partial results, like sum, min and max."""

    aggregate: Callable[[str], Column]
    value: Column

    def frame(
        self,
        partition_cols: Sequence[str],
        sort_prefix: Sequence[Column],
        order: Sequence[str],
    ) -> WindowSpec:
        """Return the measure's window spec, sorted by ``sort_prefix`` first regardless of the ``order`` direction."""
        raise NotImplementedError


class Before(Measure):
    """An aggregate over the key's preceding rows; null for its first row."""

    def frame(
        self,
        partition_cols: Sequence[str],
        sort_prefix: Sequence[Column],
        order: Sequence[str],
    ) -> WindowSpec:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_prefix, *order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )


class After(Measure):
    """An aggregate over the key's following rows; null for its last row."""

    def frame(
        self,
        partition_cols: Sequence[str],
        sort_prefix: Sequence[Column],
        order: Sequence[str],
    ) -> WindowSpec:
        descending = map(F.desc, order)
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_prefix, *descending)
            .rowsBetween(Window.unboundedPreceding, -1)
        )


class Overall(Measure):
    """An aggregate over all of the key's rows."""

    def frame(
        self,
        partition_cols: Sequence[str],
        sort_prefix: Sequence[Column],
        order: Sequence[str],
    ) -> WindowSpec:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_prefix, *order)
        return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket_expr: Column,
    **measures: Measure,
) -> DataFrame:
    """Add one column per measure. ``bucket_expr`` must be non-decreasing with respect to ``order``.

    ``df`` is used twice, for the carry rows and for the result. If it is an aggregate and the measures use all of its
    columns, Spark reuses its shuffle output instead of recomputing it.
    """
    bucketed = df.withColumns({"_band": bucket_expr, **_get_measure_values(measures)})
    partials = bucketed.groupBy(*keys, "_band").agg(
        *(measure.aggregate(name).alias(name) for name, measure in measures.items())
    )
    carry_rows = _apply_window_aggregates(
        partials, keys, [], ["_band"], measures
    ).withColumn("_carry", F.lit(True))
    # The carry row of an Overall measure already includes its own bucket, so drop the values to avoid double counting.
    data_rows = bucketed.drop(
        *(name for name, measure in measures.items() if isinstance(measure, Overall))
    )
    aggregated = _apply_window_aggregates(
        union_all([data_rows, carry_rows]),
        [*keys, "_band"],
        [F.desc("_carry")],
        order,
        measures,
    )
    return aggregated.filter(F.col("_carry").isNull()).select(*df.columns, *measures)


def with_running_aggregates_by_time(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **measures: Measure
) -> DataFrame:
    """Apply :func:`with_running_aggregates` with equal-frequency time buckets. ``order`` must start with a timestamp.

    Buckets are narrow where rows are dense, so even a short burst is split. Computing the boundaries triggers a job.
    """
    return _aggregate_in_quantile_bands(
        df, keys, order, F.unix_micros(order[0]), measures
    )


def with_small_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    expand: Callable[[DataFrame], DataFrame] = lambda df: df,
    **measures: Measure,
) -> DataFrame:
    """Add running aggregates to ``expand(df)`` when most keys have few rows. The first ``order`` column must be numeric.

    :func:`with_running_aggregates` would produce about one carry row per input row, so only hot keys are bucketed and
    the rest use a regular window. Detecting hot keys triggers a job, so ``df`` should be cheap to recompute.

    ``expand`` may double each row and add columns, including additional ``keys``. For the regular window, rows are
    shuffled before expansion, by the keys already present in ``df``.
    """
    existing_keys = [key for key in keys if key in df.columns]
    flagged, has_hot_keys = flag_hot_keys(df, *existing_keys)
    regular_rows, hot_rows = (
        flagged.filter(F.col("_busy") == is_hot).drop("_busy")
        for is_hot in (False, True)
    )
    repartitioned = regular_rows.repartition(
        _EXPANSION_ROOM * _get_shuffle_partitions(df), *existing_keys
    )
    results = [
        _apply_window_aggregates(
            expand(repartitioned).withColumns(_get_measure_values(measures)),
            keys,
            [],
            order,
            measures,
        )
    ]
    if has_hot_keys:
        results.append(
            _aggregate_in_quantile_bands(
                expand(hot_rows), keys, order, F.col(order[0]), measures
            )
        )
    return union_all(results)


def flag_hot_keys(df: DataFrame, *keys: str) -> tuple[DataFrame, bool]:
    """Return ``df`` with a ``_busy`` flag marking hot ``keys``, and whether any were found. Triggers a job.

    Counting per key would shuffle nearly every row, so keys are counted in hash buckets. The few regular keys that
    share a bucket with a hot key are also flagged.
    """
    num_buckets = _BUCKETS_PER_TASK * _get_shuffle_partitions(df)
    bucketed = df.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(num_buckets)))
    salting = Salting.measure(bucketed, "_bucket")
    return bucketed.withColumn("_busy", salting.is_busy("_bucket")).drop(
        "_bucket"
    ), bool(salting.salts)


def compute_value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, **count_conditions: Column
) -> DataFrame:
    """Compute the exact distribution of the non-null numeric column ``value_col`` within each key.

    Returns one row per key and distinct value, with its frequency (``copies``), the number of rows with a smaller
    value (``below``) and the key's row count (``population``). Each ``name=condition`` in ``count_conditions`` adds a
    count of the value's rows that meet the condition.
    """
    counts = [
        F.count_if(condition).alias(name)
        for name, condition in count_conditions.items()
    ]
    histogram = checkpoint_rows(
        df.groupBy(*keys, value_col).agg(F.count("*").alias("copies"), *counts)
    )
    signed_log = F.signum(value_col) * F.log1p(F.abs(F.col(value_col).cast("double")))
    bucket_expr = F.floor(signed_log * _BANDS_PER_LOG_UNIT)
    frequency = F.col("copies")
    ranked = with_running_aggregates(
        histogram,
        keys,
        [value_col],
        bucket_expr,
        below=Before(F.sum, frequency),
        population=Overall(F.sum, frequency),
    )
    return ranked.fillna({"below": 0})


def exact_percentile(value_col: str, percent: int) -> Column:
    """Return a nearest-rank percentile aggregate over the output of :func:`compute_value_ranks`.

    The result is the smallest value that at least ``percent`` percent of the key's rows do not exceed.
    """
    reaches_percentile = (F.col("below") + F.col("copies")) * 100 >= F.col(
        "population"
    ) * percent
    return F.min(F.when(reaches_percentile, F.col(value_col)))


def as_of_join(
    events: DataFrame, lookup: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Add to each event its key's ``latest`` lookup row at or before the event time, and its ``earliest`` overall.

    Both are structs of the non-key lookup columns, or null. On tied timestamps, the greatest struct is the latest.
    The inputs are unioned and ordered by time rather than joined, which avoids a many-to-many join.
    """
    value_cols = [name for name in lookup.columns if name not in (key, time_col)]
    lookup_structs = lookup.select(
        key, time_col, F.struct(time_col, *value_cols).alias("_mark")
    )
    timeline = checkpoint_rows(
        union_all([events.withColumn("_event", F.lit(True)), lookup_structs])
    )
    lookup_row = F.col("_mark")
    matched = with_running_aggregates_by_time(
        timeline,
        [key],
        [time_col, "_event"],
        latest=Before(F.max, lookup_row),
        earliest=Overall(F.min, lookup_row),
    )
    return matched.filter("_event").drop("_event", "_mark")


def numbered(df: DataFrame, order: Sequence[Column], output_col: str) -> DataFrame:
    """Add a global 1-based row number, sorted by ``order``.

    Range partitions are sorted in parallel, and only their sizes and first IDs are collected to the driver.
    """
    sorted_df = checkpoint_rows(
        df.orderBy(*order).withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = (
        sorted_df.groupBy("_range")
        .agg(F.min("_id").alias("first_id"), F.count("*").alias("size"))
        .collect()
    )
    offsets = [0] * (max((stats["_range"] for stats in partition_stats), default=0) + 1)
    cumulative_count = 0
    for partition_id, first_id, size in sorted(partition_stats):
        offsets[partition_id] = cumulative_count + 1 - first_id
        cumulative_count += size
    return sorted_df.select(
        *df.columns, (F.col("_id") + F.get(F.lit(offsets), "_range")).alias(output_col)
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _get_measure_values(measures: Mapping[str, Measure]) -> dict[str, Column]:
    return {name: measure.value for name, measure in measures.items()}


def _apply_window_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    sort_prefix: Sequence[Column],
    order: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Replace each measure's value column with its aggregate over the measure's window frame."""
    return df.withColumns(
        {
            name: measure.aggregate(name).over(measure.frame(keys, sort_prefix, order))
            for name, measure in measures.items()
        }
    )


def _aggregate_in_quantile_bands(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sort_value: Column,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Apply :func:`with_running_aggregates`, bucketing by approximate quantiles of the numeric ``sort_value``."""
    num_buckets = _BANDS_PER_TASK * _get_shuffle_partitions(df)
    with_sort_value = df.withColumn("_place", sort_value.cast("double"))
    bounds = with_sort_value.approxQuantile(
        "_place", [i / num_buckets for i in range(1, num_buckets)], 0.25 / num_buckets
    ) or [0.0]
    bucketizer = Bucketizer(
        splits=[-math.inf, *sorted(set(bounds)), math.inf],
        inputCol="_place",
        outputCol="_period",
    )
    bucketed = bucketizer.transform(with_sort_value).drop("_place")
    return with_running_aggregates(
        bucketed, keys, order, F.col("_period").cast("int"), **measures
    ).drop("_period")

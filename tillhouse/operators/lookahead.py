"""Time-bounded lookahead over each key's rows that scales to hot keys and bursts of events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import to_micros, add_duration, time_bucket_index
from tillhouse.operators.running import (
    After,
    Before,
    with_running_aggregates_by_time,
    flag_hot_keys,
    with_small_group_aggregates,
)
from tillhouse.runtime import checkpoint_rows


def with_next(
    df: DataFrame,
    key: str,
    time_col: str,
    tiebreakers: Sequence[str],
    max_gap: timedelta,
) -> DataFrame:
    """Add a ``next`` struct with the ``tiebreakers`` of the key's next row, or null if none is within ``max_gap``.

    Rows are ordered by ``time_col`` and then ``tiebreakers``, which together must be unique within a key. Only the
    first row of each time bucket is carried over to the previous bucket.
    """
    lead_df = with_running_aggregates_by_time(
        checkpoint_rows(df),
        [key],
        [time_col, *tiebreakers],
        next=After(F.min, F.struct(time_col, *tiebreakers)),
    )
    next_row = F.col("next")
    return lead_df.withColumn(
        "next",
        F.when(
            next_row[time_col] <= add_duration(time_col, max_gap),
            next_row.dropFields(time_col),
        ),
    )


def with_forward_sums(
    df: DataFrame, key: str, time_col: str, duration: timedelta, **sums: str
) -> DataFrame:
    """For each ``name=column``, add the per-key sum of ``column`` over ``[time_col, time_col + duration)``.

    ``df`` must have one row per key and timestamp, and should be cheap to recompute. Time is split into buckets of
    length ``duration``, and each row is replicated into the previous bucket. Each sum is then a suffix sum of the
    row's own bucket plus a prefix sum of the next. This takes one pass in each direction regardless of window size,
    and avoids subtraction, so a large value nearby cannot cause precision loss in a small sum. Skewed buckets are
    split across tasks.
    """
    is_copy = F.col("_copy")
    copy_flags = F.when(F.coalesce(*sums.values()).isNull(), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    bucket_index = time_bucket_index(time_col, duration) - is_copy.cast("int")

    def expand_into_buckets(subset: DataFrame) -> DataFrame:
        replicated = subset.withColumn(
            "_copy",
            F.explode(F.when(is_copy.isNull(), copy_flags).otherwise(F.array(is_copy))),
        )
        return replicated.withColumns(
            {
                "_slice": bucket_index,
                "_offset": F.pmod(F.unix_micros(time_col), F.lit(to_micros(duration))),
            }
        )

    # Only hot-key rows are replicated before the shuffle, so they partition by time bucket. Other rows have null
    # ``_copy`` and ``_spread``: they are shuffled once, with the rest of their key, and replicated afterwards.
    flagged, _ = flag_hot_keys(df, key)
    shuffle_input = flagged.select(
        *df.columns, F.explode_outer(F.when(F.col("_busy"), copy_flags)).alias("_copy")
    )
    shuffle_input = shuffle_input.withColumn("_spread", bucket_index)
    measures, totals = {}, {}
    for name, column in sums.items():
        suffix_sum_col = f"_rest_{name}"
        prefix_sum_col = f"_start_{name}"
        measures[suffix_sum_col] = After(F.sum, F.when(~is_copy, F.col(column)))
        measures[prefix_sum_col] = Before(F.sum, F.when(is_copy, F.col(column)))
        totals[name] = (
            F.zeroifnull(column)
            + F.zeroifnull(suffix_sum_col)
            + F.zeroifnull(prefix_sum_col)
        )
    aggregated = with_small_group_aggregates(
        shuffle_input,
        [key, "_slice", "_spread"],
        ["_offset", "_copy"],
        expand_into_buckets,
        **measures,
    )
    return aggregated.filter(~is_copy).withColumns(totals).select(*df.columns, *sums)

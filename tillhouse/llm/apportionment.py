"""Weighted allocation of a total, as capped fractional shares or as integer seats by the Sainte-Lague method.

Both operate on tables with one row per party, such as a source or a shard, and never on documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def allocate_capped_shares(
    df: DataFrame, output_col: str, weight: Column, cap: Column, total: Column
) -> DataFrame:
    """Add ``output_col`` with each party's share of ``total`` by ``weight``, redistributing any excess over ``cap``.

    This is water-filling: parties reach their caps in order of cap-to-weight ratio. For each party, assuming that all
    preceding parties are capped gives a candidate allocation per unit weight; the largest candidate is the correct
    one. A party with no weight gets nothing.
    """
    ratio_window = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), weight)
    prior_caps = F.coalesce(
        F.sum(cap).over(ratio_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    prior_weight = F.coalesce(
        F.sum(weight).over(ratio_window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0),
    )
    level = F.when(
        weight > 0,
        F.try_divide(
            total - prior_caps, F.sum(weight).over(Window.partitionBy()) - prior_weight
        ),
    )
    max_level = F.coalesce(F.max("_level").over(Window.partitionBy()), F.lit(0))
    share = F.least(cap, weight * max_level).cast("double")
    return df.withColumn("_level", level).withColumn(output_col, share).drop("_level")


def sainte_lague(
    df: DataFrame,
    output_col: str,
    votes: Column,
    seats: Column,
    party_col: str,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col`` with each party's seat count, allocating each group's ``seats`` by highest votes / (2s + 1).

    Ties are broken by ``party_col`` ascending, nulls last. With n parties, a party with vote share p gets within
    (n p + 1) / 2 seats of its exact quota. Seats below that range are guaranteed and only the quotients within it
    are ranked, so the cost is independent of the number of seats.
    """
    window = Window.partitionBy(*group_cols)
    share = F.coalesce(F.try_divide(votes, F.sum(votes).over(window)), F.lit(0.0))
    margin = (F.count("*").over(window) * share + 1) / 2
    bounds_df = df.withColumns(
        {
            "_certain": F.greatest(F.floor(seats * share - margin), F.lit(0)),
            "_most": F.ceil(seats * share + margin),
        }
    )
    open_seats_df = bounds_df.withColumn(
        "_open", seats - F.sum("_certain").over(window)
    )
    candidates_df = open_seats_df.withColumn(
        "_held", F.explode(F.sequence("_certain", "_most"))
    )
    rank_window = window.orderBy(
        (votes / (2 * F.col("_held") + 1)).desc(),
        F.col(party_col).asc_nulls_last(),
        "_held",
    )
    ranked_df = candidates_df.withColumn(
        "_won", (F.row_number().over(rank_window) <= F.col("_open")) & (votes > 0)
    )
    return ranked_df.groupBy(*df.columns).agg(
        (F.min("_certain") + F.count_if("_won")).alias(output_col)
    )

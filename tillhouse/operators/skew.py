"""Many-to-one joins on skewed keys.

Spark only splits a skewed join automatically when both sides come directly from a shuffle, which is not the case
when the lookup is aggregated by the join key. These joins salt the hot keys instead.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Limit each key or salt to 1/N of the average rows per task. This also bounds the number of hot keys.
_PORTIONS_PER_TASK = 4


@dataclass(frozen=True)
class Salting:
    """The number of salts for each hot key, indexed by key hash."""

    salts: Mapping[int, int]

    @classmethod
    def measure(cls, df: DataFrame, *keys: str) -> Salting:
        """Detect the hot keys in ``df``. This triggers a job, so ``df`` should be cheap to recompute."""
        num_splits = _PORTIONS_PER_TASK * int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        key_counts = (
            df.select(F.xxhash64(*keys).alias("key_hash"))
            .rollup("key_hash")
            .agg(F.count("*").alias("size"))
        )
        # The rollup total is collected with the largest keys. Fewer than ``num_splits`` keys can exceed the split size.
        top_counts = dict(
            key_counts.orderBy(F.desc("size")).limit(num_splits).collect()
        )
        split_size = math.ceil(top_counts.pop(None, 0) / num_splits)
        return cls(
            {
                key_hash: math.ceil(size / split_size)
                for key_hash, size in top_counts.items()
                if size > split_size
            }
        )

    def join(
        self, df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Perform a salted inner or left (outer, semi, anti) join with the same result as an unsalted one.

        The salt is a hash of the row's values and partition ID, so duplicate rows are spread as well, and a retried
        task sends every row to the same shuffle partition.
        """
        if not self.salts:
            return df.join(lookup, key, how)
        num_salts = self._salt_count(key)
        salted = df.withColumn(
            "_salt", F.pmod(F.hash(*df.columns, F.spark_partition_id()), num_salts)
        )
        replicated_lookup = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted.join(replicated_lookup, [key, "_salt"], how).drop("_salt")

    def is_busy(self, *keys: str) -> Column:
        """Return a boolean column that is true where ``keys`` match a detected hot key."""
        return self._salt_count(*keys) > 1 if self.salts else F.lit(False)

    def _salt_count(self, *keys: str) -> Column:
        hashes_by_count = defaultdict(list)
        for key_hash, count in self.salts.items():
            hashes_by_count[count].append(f"{key_hash}L")
        hash_expr = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
        cases = [
            f"WHEN {hash_expr} IN ({', '.join(hashes)}) THEN {count}"
            for count, hashes in hashes_by_count.items()
        ]
        return F.expr(f"CASE {' '.join(cases)} ELSE 1 END")


def salted_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup``, detecting and salting the hot keys in ``df``."""
    return Salting.measure(df, key).join(df, lookup, key, how)

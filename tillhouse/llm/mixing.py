"""Mix sources to target weights by sampling fixed-size blocks of words, using only DataFrame functions.

Whole blocks are allocated to sources with the Sainte-Lague method. The same method divides each source's blocks among
its districts (groups of shards), and each district's among its shards. Each shard concatenates its documents in a
seeded order into a circular sequence, the ring, and samples its quota of consecutive blocks from a seeded start block.
Multiple passes over the ring oversample documents evenly, and at most two documents per shard are partially sampled.
No task holds all documents or all shards of a large source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.apportionment import allocate_capped_shares, sainte_lague
from tillhouse.llm.corpus import WORD_PATTERN, join_decisions
from tillhouse.operators.columns import join_null_safe
from tillhouse.runtime import materialize_as_parquet

# Reduce the block size until the smallest target has this many blocks, limiting rounding error to about 1% per source.
_MIN_BLOCKS = 100


@dataclass(frozen=True)
class Mixture:
    """A source mixture that samples ``budget`` times the corpus word count, using no source over ``max_repeats`` times.

    ``weights`` maps sources to weights; unlisted sources get zero. If it is a sequence, the weights are assigned
    cyclically to the sources in code point order, nulls last.

    A null source is treated as a regular source. Null or empty texts have no words and are never sampled. Duplicate
    rows and rows with a null id count individually. Other columns are ignored, empty input gives empty output, and
    results are deterministic.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: int = 2
    block_words: int = 1024
    shard_words: int = 250_000
    district_shards: int = 4096
    seed: int = 0

    def select(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and ``spans`` for each row.

        Sizes are in words. ``spans`` holds the ``start`` and ``end`` word offsets of each sampled range, and ``taken``
        is their total length.
        """
        bundles = materialize_as_parquet(self._bundles(documents), "sizes")
        source_quotas = materialize_as_parquet(
            self._source_quotas(bundles), "source-quotas"
        )

        first_shard = F.pmod(self._seeded("shard", "doc_id", "size"), "shards")
        shard = (first_shard + F.col("bundle")) % F.col("shards")
        sharded = join_null_safe(bundles, source_quotas, ["source"]).withColumn(
            "shard", shard
        )
        shard_quotas = materialize_as_parquet(
            self._shard_quotas(sharded), "shard-quotas"
        )

        sort_keys = self._seeded("order", "doc_id"), "doc_id", "size", "bundle"
        window = (
            Window.partitionBy("source", "shard")
            .orderBy(*sort_keys)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        with_offsets = sharded.withColumn("bundle_end", F.sum("words").over(window))
        with_positions = (
            join_null_safe(with_offsets, shard_quotas, ["source", "shard"])
            .withColumn("from_end", F.explode(F.sequence(F.lit(1), "rows")))
            .withColumn(
                "position", F.col("bundle_end") - F.col("from_end") * F.col("size")
            )
        )
        sampled_words = F.aggregate(
            "spans",
            F.lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        )
        return with_positions.withColumn("spans", self._spans()).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words.alias("taken"),
            "source",
            "spans",
        )

    def resample(self, documents: DataFrame) -> DataFrame:
        """Return the mixed corpus, repeating each full row by the number of times it is sampled, rounded half up."""
        copies = (
            F.round(F.try_divide(F.sum("taken"), F.sum("size")))
            .cast("int")
            .alias("copies")
        )
        copy_counts = materialize_as_parquet(
            self.select(documents).groupBy("doc_id", "source").agg(copies), "copies"
        )
        joined = join_decisions(
            documents,
            copy_counts,
            doc_id=F.col("doc_id"),
            source=F.col("source").cast("string"),
        )
        return joined.select(
            "document", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        ).select("document.*")

    def _bundles(self, documents: DataFrame) -> DataFrame:
        """Count rows by ``doc_id``, ``source`` and ``size``, and split each group into numbered, shard-sized bundles.

        The ``bundle`` number acts as a salt: these rows are otherwise identical and would all hash to the same shard.
        """
        word_count = F.coalesce(
            F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)
        ).cast("long")
        sizes = documents.select(
            "doc_id", F.col("source").cast("string"), word_count.alias("size")
        )
        max_rows = F.ceil(self.shard_words / F.greatest("size", F.lit(1)))
        bundle = F.explode(F.sequence(F.lit(0), F.ceil(F.col("count") / max_rows) - 1))
        n_rows = F.least(max_rows, F.col("count") - F.col("bundle") * max_rows)
        bundles = sizes.groupBy(*sizes.columns).count().withColumn("bundle", bundle)
        return bundles.select(
            *sizes.columns,
            "bundle",
            n_rows.alias("rows"),
            (n_rows * F.col("size")).alias("words"),
        )

    def _source_quotas(self, bundles: DataFrame) -> DataFrame:
        """Compute ``source_size``, ``target``, ``block_size``, ``blocks`` and number of ``shards`` per ``source``."""
        global_window = Window.partitionBy()
        # Texts with no words take no space on the ring, but still add rows to a task.
        n_shards = F.ceil(F.greatest(F.sum("words"), F.sum("rows")) / self.shard_words)
        sources = bundles.groupBy("source").agg(
            F.sum("words").alias("source_size"), n_shards.alias("shards")
        )
        weighted = sources.withColumns(
            {
                "weight": self._weight(),
                "budget": self.budget * F.sum("source_size").over(global_window),
            }
        )
        cap = self.max_repeats * F.col("source_size")
        targets = allocate_capped_shares(
            weighted, "target", F.col("weight"), cap, F.col("budget")
        )
        min_target = F.min(F.nullif("target", F.lit(0.0))).over(global_window)
        block_size = F.greatest(
            F.least(F.floor(min_target / _MIN_BLOCKS), F.lit(self.block_words)),
            F.lit(1),
        )
        total_blocks = F.round(
            F.sum("target").over(global_window) / F.col("block_size")
        ).cast("long")
        with_totals = targets.withColumn("block_size", block_size).withColumn(
            "seats", total_blocks
        )
        quotas = sainte_lague(
            with_totals, "blocks", F.col("target"), F.col("seats"), "source"
        )
        return quotas.select(
            "source", "source_size", "target", "block_size", "blocks", "shards"
        )

    def _shard_quotas(self, sharded: DataFrame) -> DataFrame:
        """Compute the word count (``ring``) and block ``quota`` per ``source`` and ``shard``."""
        shards = sharded.groupBy("source", "blocks", "shard").agg(
            F.sum("words").alias("ring")
        )
        shards = shards.withColumn(
            "district", F.floor(F.col("shard") / self.district_shards)
        )
        districts = shards.groupBy("source", "blocks", "district").agg(
            F.sum("ring").alias("votes")
        )
        district_quotas = sainte_lague(
            districts, "seats", F.col("votes"), F.col("blocks"), "district", ["source"]
        )
        district_keys = ["source", "district"]
        joined = join_null_safe(
            shards, district_quotas.select(*district_keys, "seats"), district_keys
        )
        quotas = sainte_lague(
            joined, "quota", F.col("ring"), F.col("seats"), "shard", district_keys
        )
        return quotas.select("source", "shard", "ring", "quota")

    def _weight(self) -> Column:
        source = F.col("source")
        if isinstance(self.weights, Mapping):
            cases = [
                F.when(source.eqNullSafe(name), float(weight))
                for name, weight in self.weights.items()
            ]
            return F.coalesce(*cases, F.lit(0.0))
        source_index = F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
        return F.get(
            F.lit([float(weight) for weight in self.weights]),
            source_index % len(self.weights),
        )

    def _spans(self) -> Column:
        """Return the overlap between the document and the shard's sampled blocks for each pass over the ring."""
        ring_size = F.col("ring")
        block_size = F.col("block_size")
        first_block = F.pmod(
            self._seeded("block", "source", "shard"),
            F.greatest(F.ceil(ring_size / block_size), F.lit(1)),
        )
        start = first_block * block_size - F.col("position")
        end = start + F.least(F.col("quota") * block_size, self.max_repeats * ring_size)

        def get_overlap(repeat: Column) -> Column:
            low = F.greatest(start - repeat * ring_size, F.lit(0))
            high = F.least(end - repeat * ring_size, F.col("size"))
            return F.struct(low.alias("start"), high.alias("end"))

        repeats = F.sequence(F.lit(0), F.lit(self.max_repeats))
        return F.filter(
            F.transform(repeats, get_overlap), lambda span: span["start"] < span["end"]
        )

    def _seeded(self, salt: str, *columns: str) -> Column:
        return F.xxhash64(F.lit(self.seed), F.lit(salt), *columns)

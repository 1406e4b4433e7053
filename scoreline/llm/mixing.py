"""Mix sources to target weights using Sainte-Laguë apportionment.

Each source's documents are concatenated in a seeded order, once per allowed epoch, and split into blocks with equal
word counts. The mix has a fixed number of block slots. Each slot in turn is assigned to the source with the highest
quotient target / (2 * slots assigned + 1), so every contiguous range of slots, and therefore every shard, contains
the sources in proportion. Each source then fills its quotas with blocks in a seeded order, epoch by epoch.

Sources, quotas and blocks are all DataFrames. Running totals and rankings range-partition a hot source to avoid skew.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreline.llm.corpus import document_key, text_bytes
from scoreline.llm.sampling import seeded_hash
from scoreline.llm.tasks import map_partitions
from scoreline.operators.blocks import apply_block_windows, sum_preceding
from scoreline.operators.joins import null_safe_join
from scoreline.operators.ranking import with_row_number
from scoreline.sources.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A source misses its target by about a block, so blocks are kept small enough for the average source to get this many.
BLOCKS_PER_SOURCE = 500


@dataclass(frozen=True)
class MixPlan:
    """The plan for a data mix.

    targets: each ``source`` with its ``source_size`` and ``target`` in words.
    layout: each document's ``key``, ``source``, ``size`` and ``offset`` within its source.
    quotas: per ``shard`` and ``source``, the block ``quota``, the assigned ``slots``, and the number of blocks in
        earlier shards (``blocks_before``).
    pieces: per ``shard`` and ``slot``, the document chunks in that block, each with its word range
        [``first_word``, ``end_word``) and its ``position`` in the block.
    """

    block_words: int
    targets: DataFrame
    layout: DataFrame
    quotas: DataFrame
    pieces: DataFrame

    def taken_words(self) -> DataFrame:
        """Return each document's ``size``, its source's size and target, and its words ``taken``, including repeats."""
        join_keys = ["source", "offset", "size"]
        word_counts = self.pieces.groupBy(*join_keys).agg(
            F.expr("sum(end_word - first_word) AS taken")
        )
        documents = null_safe_join(
            null_safe_join(self.layout, word_counts, join_keys, "left"),
            self.targets,
            ["source"],
        )
        return documents.selectExpr(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "nvl(taken, 0) AS taken",
            "source",
        )

    def texts(self, docs: DataFrame) -> DataFrame:
        """Extract each chunk's ``text`` from the ``docs`` used for planning. Sort by ``slot`` and ``position`` to read."""
        chunk = F.struct(
            "first_word", "end_word", "shard", "slot", "position", "source"
        )
        # Any number of duplicate rows may share a key, but each has its own offset, which keeps the collected lists small.
        chunks_by_doc = self.pieces.groupBy("key", "source", "offset").agg(
            F.collect_list(chunk).alias("pieces")
        )
        joined = (
            docs.select(document_key(), text_bytes())
            .dropDuplicates(["key"])
            .join(chunks_by_doc, "key")
        )
        schema = "doc_id BIGINT, text STRING, source STRING, n_words BIGINT, shard BIGINT, slot BIGINT, position BIGINT"
        return map_partitions(
            joined.select("key.doc_id", "text", "pieces"), _extract_chunks, schema
        )


def _extract_chunks(rows: Iterator[tuple]) -> Iterator[tuple]:
    word_with_whitespace = re.compile(rb"\S+\s*")
    for doc_id, text, chunks in rows:
        words = word_with_whitespace.findall(text)
        for chunk in chunks:
            chunk_words = words[chunk["first_word"] : chunk["end_word"]]
            chunk_text = b"".join(chunk_words).rstrip().decode(errors="replace")
            yield doc_id, chunk_text, chunk["source"], len(chunk_words), chunk[
                "shard"
            ], chunk["slot"], chunk["position"]


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with nulls last."""
    sources = docs.select("source", F.isnull("source").alias("is_null")).distinct()
    numbered = with_row_number(sources, [], ["is_null", "source"], "number")
    weights = F.lit([float(weight) for weight in weight_cycle])
    return numbered.select(
        "source",
        F.get(weights, ((F.col("number") - 1) % len(weight_cycle)).cast("int")).alias(
            "weight"
        ),
    )


def compute_capped_targets(
    sources: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Allocate ``share`` times the total words by ``weight``, capping each ``target`` at ``max_epochs`` of its source.

    This is water-filling: repeatedly redistributing the excess converges to one rate of words per unit of weight.
    Sources reach their caps in order of size per weight, so that rate is the maximum left after capping any prefix.
    """
    budget, total_weight = sources.agg(
        F.sum("source_size") * float(share), F.sum("weight")
    ).first()
    cap = F.col("source_size") * max_epochs
    weighted = sources.filter("weight > 0").withColumn("full_at", cap / F.col("weight"))
    prefix_sums = apply_block_windows(
        weighted,
        [],
        ["full_at", "source"],
        capped=sum_preceding(cap),
        capped_weight=sum_preceding(F.col("weight")),
    )
    uncapped_weight = F.greatest((total_weight or 0) - F.col("capped_weight"), "weight")
    words_per_weight = (
        prefix_sums.agg(
            F.max(((budget or 0) - F.col("capped")) / uncapped_weight)
        ).first()[0]
        or 0.0
    )
    return sources.select(
        "source",
        "source_size",
        F.least(cap, words_per_weight * F.col("weight")).alias("target"),
    )


def _split_into_blocks(
    layout: DataFrame, targets: DataFrame, block_words: int, max_epochs: int
) -> DataFrame:
    """Return one row for each overlap between a document and a ``block`` of its source, in every epoch."""
    block_ids = F.expr(
        f"sequence(start div {block_words}, (start + size - 1) div {block_words})"
    )
    overlaps = (
        null_safe_join(
            layout.filter("size > 0"), targets.filter("target > 0"), ["source"]
        )
        .withColumn("epoch", F.expr(f"explode(sequence(0, {max_epochs - 1}))"))
        .withColumn("start", F.expr("epoch * source_size + offset"))
        .withColumn("block", F.explode(block_ids))
    )
    block_start = F.col("block") * block_words - F.col("start")
    is_partial = (F.col("block") + 1) * block_words > F.col("source_size") * max_epochs
    return overlaps.withColumns(
        {
            # If a source's final block is partial, sort it after every epoch so it is used last.
            "epoch": F.when(is_partial, max_epochs).otherwise(F.col("epoch")),
            "first_word": F.greatest(block_start, F.lit(0)),
            "end_word": F.least(block_start + block_words, "size"),
            "position": F.greatest(-block_start, F.lit(0)),
        }
    )


def _claim(block_words: int, max_epochs: int) -> Column:
    """Return the target in blocks. Capped sources round up to include their partial block, so small ones aren't dropped."""
    target_blocks = F.col("target") / block_words
    return F.when(
        F.col("target") == F.col("source_size") * max_epochs, F.ceil(target_blocks)
    ).otherwise(target_blocks)


def allocate_shard_quotas(
    blocks: DataFrame, n_slots: int, blocks_per_shard: int
) -> DataFrame:
    """Compute shard quotas by assigning slots to the highest Sainte-Laguë quotients, breaking ties by source order.

    ``blocks`` has one row per block that a ``source`` could supply, with its ``claim`` and a zero-based ``seat`` index.
    """
    quotients = blocks.selectExpr(
        "source", "seat", "-claim / (2 * seat + 1) AS falling_quotient"
    )
    ranked = with_row_number(
        quotients, [], ["falling_quotient", "source", "seat"], "rank"
    )
    allocated = ranked.filter(F.col("rank") <= n_slots).withColumn(
        "slot", F.col("rank") - 1
    )
    return allocated.groupBy(
        F.expr(f"slot div {blocks_per_shard} AS shard"), "source"
    ).agg(
        F.count("*").alias("quota"),
        F.sort_array(F.collect_list("slot")).alias("slots"),
        F.min("seat").alias("blocks_before"),
    )


def _word_count() -> Column:
    return F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN))).cast("long")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float,
    max_epochs: int,
    *,
    max_block_words: int = 512,
    blocks_per_shard: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the total words in ``docs``, using the ``weight`` of each ``source`` in ``weights``.

    No word is sampled more than ``max_epochs`` times. The result is deterministic for a given input and seed.

    Null or blank texts have size 0 and are never sampled. Long texts span multiple blocks. A null source is treated as
    a regular source. Sources without a positive weight are excluded; if a source has several weights, the maximum is
    used. Every row counts as a document, including duplicates and rows with a null id. Empty input gives an empty mix.
    Other columns are ignored.
    """
    sizes = materialize(
        docs.select(document_key(), "source", _word_count().alias("size")), "sizes"
    )
    hashed_docs = sizes.withColumn("draw", seeded_hash(seed, "key"))
    layout = apply_block_windows(
        hashed_docs, ["source"], ["draw", "key"], offset=sum_preceding(F.col("size"))
    ).drop("draw")

    weights = weights.groupBy("source").agg(
        F.max(F.col("weight").cast("double")).alias("weight")
    )
    sources = null_safe_join(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        weights,
        ["source"],
        "left",
    )
    sources = materialize(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0))), "sources"
    )
    targets = compute_capped_targets(sources, share, max_epochs)
    n_words, n_sources = (
        targets.filter("target > 0")
        .selectExpr("nvl(sum(target), 0)", "greatest(count(*), 1)")
        .first()
    )
    block_words = min(
        max_block_words, max(1, int(n_words / n_sources / BLOCKS_PER_SOURCE))
    )

    block_targets = targets.withColumn("claim", _claim(block_words, max_epochs))
    n_slots = round(block_targets.agg(F.sum("claim")).first()[0] or 0)
    overlaps = materialize(
        _split_into_blocks(layout, block_targets, block_words, max_epochs), "overlaps"
    )
    blocks = overlaps.filter("position = 0").select("source", "claim", "block", "epoch")
    quotas = allocate_shard_quotas(
        blocks.withColumnRenamed("block", "seat"), n_slots, blocks_per_shard
    )

    slots = quotas.selectExpr(
        "shard", "source", "blocks_before", "posexplode(slots) AS (turn, slot)"
    )
    slots = slots.withColumn("seat", F.expr("blocks_before + turn"))
    hashed_blocks = blocks.select(
        "source", "block", "epoch", seeded_hash(seed, "source", "block").alias("draw")
    )
    ranked = apply_block_windows(
        hashed_blocks, ["source"], ["epoch", "draw"], seat=sum_preceding(F.lit(1))
    ).drop("epoch", "draw")
    chunks = null_safe_join(
        overlaps, null_safe_join(slots, ranked, ["source", "seat"]), ["source", "block"]
    ).select(
        "shard",
        "slot",
        "position",
        "source",
        "key",
        "offset",
        "size",
        "first_word",
        "end_word",
    )
    return MixPlan(block_words, targets, layout, quotas, chunks)

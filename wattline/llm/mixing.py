"""Weighted source mixing with a low-discrepancy schedule.

Each source's documents are shuffled, concatenated once per epoch, and split into blocks with a
fixed word count. The mix is a sequence of slots holding one block each. Slot ``n`` is assigned to
the source whose cumulative weight interval contains the ``n``-th golden-ratio point, and a source's
``k``-th slot holds its ``k``-th block. As a result, the target proportions hold for every
contiguous range of the mix as well as overall.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.numbers import floor_div
from wattline.llm.columns import (
    document_id,
    document_key,
    document_text,
    has_word,
    repeat_rows,
    word_count,
)
from wattline.llm.offsets import hash_range_bucket, range_bucket_count, with_offset
from wattline.plans.lookups import Lookup, salt
from wattline.plans.ordering import number_rows
from wattline.session import checkpoint

_GOLDEN_SECTION = (math.sqrt(5) - 1) / 2
_MAX_STRIDE_CANDIDATES = 64
_SOURCES_PER_BUCKET = 65_536


class MixPlan(NamedTuple):
    """The slot schedule and per-document usage of a mix.

    ``schedule`` has one row per span of a document's words in a slot: ``slot``, ``slot_offset``,
    ``source``, ``doc_id``, ``epoch``, ``first_word`` and ``n_words``. Indices are zero-based.

    ``usage`` has one row per input row: ``doc_id``, ``size`` in words, ``source_size``, the
    source's ``target``, ``taken`` (words sampled, including repeats), ``source`` and ``draw``.

    ``draw`` is the per-document sort key expression used to shuffle each source.
    """

    schedule: DataFrame
    usage: DataFrame
    draw: Column


def named_weights(weights: Mapping[str, float], default: float = 0) -> Column:
    """Look up each source's weight by name, falling back to ``default``."""
    pairs = (
        F.lit(item)
        for name, weight in weights.items()
        for item in (name, float(weight))
    )
    return F.coalesce(F.create_map(*pairs)[F.col("source")], F.lit(float(default)))


def cyclic_weights(*weights: float) -> Column:
    """Assign weights round-robin to sources sorted by name (code point order, nulls last)."""
    return F.array(*map(F.lit, weights))[(F.col("position") % len(weights)).cast("int")]


def mix_sources(
    documents: DataFrame,
    weight: Column,
    budget_ratio: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget_ratio`` times the total word count, allocated by source ``weight``.

    ``weight`` is an expression over ``source``, ``source_size`` and the source's ``position`` in
    name order. Each target is capped at ``max_epochs`` times the source's size, and the excess is
    redistributed to the other sources. Targets are rounded to the nearest word, so a source's last
    block may be partial and may end mid-document.

    A null source is treated like any other. Texts without words and sources without a positive
    weight are never sampled. Duplicate rows are treated as separate documents. The result is
    deterministic for a given input and ``seed``, regardless of partitioning.
    """
    if budget_ratio < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "The budget cannot be negative, nor epochs and block words below 1."
        )
    sort_key = F.xxhash64(document_key(), F.lit(seed)).alias("draw")
    size = word_count(document_text()).alias("size")
    sizes = checkpoint(documents.select(document_id(), "source", size, sort_key))
    targets = _compute_source_targets(sizes, weight, budget_ratio, max_epochs)
    num_blocks = floor_div(F.col("quota") + (block_words - 1), block_words)
    sources = Lookup(targets.withColumn("blocks", num_blocks), ["source"])

    bucket = hash_range_bucket(documents.sparkSession, F.col("draw"))
    shuffled = with_offset(
        sizes, F.col("source"), bucket, ["draw", "doc_id"], F.col("size")
    )
    doc_offsets = checkpoint(sources.attach(shuffled, salt("draw")))
    runs = _split_into_block_runs(doc_offsets, max_epochs, block_words)
    runs = runs.join(_assign_slots(sources.table), ["position", "block"])

    # Within a source, offset and size uniquely identify any document that contains words.
    join_keys = ["position", "offset", "size"]
    sampled_words = runs.groupBy(*join_keys).agg(F.sum("n_words").alias("taken"))
    usage = doc_offsets.join(sampled_words, join_keys, "left").fillna({"taken": 0})
    run_cols = ("doc_id", "epoch", "first_word", "n_words")
    return MixPlan(
        runs.select("slot", "slot_offset", "source", *run_cols),
        usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source", "draw"
        ),
        sort_key,
    )


def standard_mix(documents: DataFrame) -> MixPlan:
    """Plan a mix with a 1.5x word budget, cyclic weights of 3, 1 and 2, and at most two epochs."""
    return mix_sources(
        documents, cyclic_weights(3, 1, 2), budget_ratio=1.5, max_epochs=2
    )


def mixed_documents(documents: DataFrame, plan: MixPlan) -> DataFrame:
    """Repeat each input row as many times as the plan samples it, in no particular order.

    Documents are never truncated: the one in which a source's last block ends is included if at
    least half of it is sampled. Copies keep their ``doc_id``, and identical input rows are repeated
    the same number of times.

    Within a source, documents up to a cutoff ``draw`` appear once more than the rest. Only the
    cutoffs need to be joined to the documents, which avoids shuffling the text.
    """
    cutoff_row = F.max(F.struct("times", "draw"))
    cutoffs = (
        plan.usage.filter(F.col("size") > 0)
        .groupBy("source", "draw")
        .agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias("times"))
        .groupBy("source")
        .agg(F.max("times").alias("times"), cutoff_row["draw"].alias("cutoff"))
    )
    df = documents.filter(has_word(document_text()))
    df = df.select("source", plan.draw, F.struct("*").alias("document"))
    num_copies = F.col("times") - (F.col("draw") > F.col("cutoff")).cast("int")
    sampled = (
        Lookup(cutoffs, ["source"])
        .attach(df, salt("draw"))
        .withColumn("times", num_copies)
    )
    return repeat_rows(sampled, "times").select("document.*")


def golden_ratio_stride(num_slots: int) -> int:
    """Return a stride that is coprime with ``num_slots`` and close to its golden section.

    Multiples of the stride modulo ``num_slots`` form the golden-ratio points and visit each
    position once, so every source gets exactly its allocated number of slots. Among nearby strides,
    the one with the smallest sum of continued fraction terms spreads the points most evenly.
    """

    def discrepancy_score(stride: int) -> float:
        total, dividend, divisor = 0, num_slots, stride
        while divisor:
            total, dividend, divisor = (
                total + dividend // divisor,
                divisor,
                dividend % divisor,
            )
        return total if dividend == 1 else math.inf

    ideal = round(num_slots * _GOLDEN_SECTION)
    candidates = range(
        max(1, ideal - _MAX_STRIDE_CANDIDATES), ideal + _MAX_STRIDE_CANDIDATES
    )
    return min(
        candidates, key=lambda stride: (discrepancy_score(stride), abs(stride - ideal))
    )


def _compute_source_targets(
    sizes: DataFrame, weight: Column, budget_ratio: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``position``, ``source_size``, ``target`` and rounded ``quota``."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = number_rows(totals, [F.asc_nulls_last("source")]).rows
    weight = F.greatest(weight.cast("double"), F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)

    # Water-filling: raise the words per unit of weight until uncapped sources absorb the excess.
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        budget = F.sum(
            F.col("source_size") * budget_ratio - F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            break
        level = next_level
    target = F.least(weight * level, cap)
    return sources.withColumns(
        {"target": target, "quota": F.round(target).cast("bigint")}
    )


def _split_into_block_runs(
    doc_offsets: DataFrame, max_epochs: int, block_words: int
) -> DataFrame:
    """Split each document at block boundaries for every epoch, truncating at the source's quota."""
    start = F.col("epoch") * F.col("source_size") + F.col("offset")
    end = F.least(start + F.col("size"), F.col("quota"))
    blocks = F.sequence(floor_div(start, block_words), floor_div(end - 1, block_words))
    run_start = F.greatest(start, F.col("block") * block_words)
    run_end = F.least(end, (F.col("block") + 1) * block_words)
    return (
        doc_offsets.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
        )
        .filter(start < end)
        .withColumn("block", F.explode(blocks))
        .withColumn("slot_offset", run_start % block_words)
        .withColumns({"first_word": run_start - start, "n_words": run_end - run_start})
    )


def _assign_slots(sources: DataFrame) -> DataFrame:
    """Assign each ``slot`` a source ``position`` and a ``block`` index within that source."""
    spark = sources.sparkSession
    total = sources.agg(F.sum("blocks")).first()[0] or 0
    cell_width = total // range_bucket_count(spark) + 1

    position = F.col("position")
    start = F.col("offset")
    blocks = F.col("blocks")
    intervals = with_offset(
        sources.filter(blocks > 0).select(position, blocks),
        F.lit(0),
        floor_div(position, _SOURCES_PER_BUCKET),
        [position],
        blocks,
    )
    # Bin points and intervals into equal-width grid cells to turn the range join into an equi-join.
    cells = F.sequence(
        floor_div(start, cell_width), floor_div(start + blocks - 1, cell_width)
    )
    point = (
        F.col("slot").cast("decimal(19, 0)") * golden_ratio_stride(total) % total
    ).cast("bigint")
    assigned = (
        spark.range(total)
        .toDF("slot")
        .withColumns({"point": point, "grid_cell": floor_div(point, cell_width)})
        .join(intervals.withColumn("grid_cell", F.explode(cells)), "grid_cell")
        .filter(F.col("point").between(start, start + blocks - 1))
        .select("slot", position)
    )
    bucket = floor_div(F.col("slot"), cell_width)
    ranked = with_offset(assigned, position, bucket, ["slot"], F.lit(1))
    return ranked.withColumnRenamed("offset", "block")

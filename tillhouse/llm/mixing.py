"""Mix sources to target weights, interleaved so that any contiguous range of the mix also follows those weights.

Each source is randomly ordered once per epoch and split into blocks with equal word counts. The mix is a sequence of
slots, one per block. A golden-ratio low-discrepancy sequence, mapped through the cumulative source weights, assigns
each slot to a source, and a source's n-th slot gets its n-th block. Everything uses native Spark expressions, and all
running totals use range-partitioned sorts, so neither a huge source nor millions of small ones end up in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.columns import (
    WORD_PATTERN,
    get_column_refs,
    integer_divide,
    row_key,
    text_or_empty,
)
from tillhouse.llm.lookup import join_lookup
from tillhouse.operators.joins import skew_join
from tillhouse.operators.ranking import with_row_number, with_running_totals
from tillhouse.sources.scratch import materialize

_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2
_NUM_STEP_CANDIDATES = 64
_CELLS_PER_SOURCE = 4


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix of sources.

    Each ``schedule`` row places ``n_words`` words of a document, starting at ``first_word``, at ``offset`` within
    ``slot`` for a given ``epoch``. All indices are zero-based. ``sized`` holds each input row with its word count and
    that of its source.
    """

    docs: DataFrame
    sized: DataFrame
    schedule: DataFrame
    seed: int

    def usage(self) -> DataFrame:
        """Return each input row's ``size`` and sampled word count (``taken``), and its source's size and ``target``."""
        row_usage = self.schedule.groupBy("row_no").agg(
            F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
        )
        joined = self.sized.join(row_usage, "row_no", "left").fillna({"taken": 0})
        return joined.select(
            "row_key.doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "first_slot",
        )

    def documents(self) -> DataFrame:
        """Return each input row, with all columns, once per epoch that samples at least half of its words.

        Rows with the same id, text and source get the rounded mean of their copy counts. Each source is read in hash
        order, so its last sampled sort key is a cutoff that determines which documents are included. Documents are
        therefore joined to one row per source instead of one per document, which avoids shuffling the text.
        """
        copies = F.round(F.sum("n_words") / F.first("size"))
        copy_counts = self.schedule.groupBy("row_no").agg(copies.alias("copies"))
        row_copies = self.sized.join(copy_counts, "row_no", "left").fillna(
            {"copies": 0}
        )
        last_epochs = row_copies.groupBy("origin", "row_key").agg(
            F.expr("int(round(avg(copies))) - 1 AS epoch")
        )
        cutoff_agg = F.max(
            F.struct(
                "epoch", _shuffle_sort_key(self.seed, F.col("epoch"), F.col("row_key"))
            )
        ).alias("last_pass")
        joined, cutoff = join_lookup(
            self.docs,
            _source_join_key(),
            last_epochs.filter("epoch >= 0").groupBy("origin").agg(cutoff_agg),
        )
        in_last_epoch = (
            _shuffle_sort_key(self.seed, cutoff["epoch"], row_key("text", "source"))
            <= cutoff["draw"]
        )
        repeat_count = F.when(
            text_or_empty().rlike(WORD_PATTERN),
            cutoff["epoch"] + in_last_epoch.cast("int"),
        )
        return joined.select(
            F.inline(
                F.array_repeat(F.struct(*get_column_refs(self.docs)), repeat_count)
            )
        )


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with nulls last."""
    numbered_sources, _ = with_row_number(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "number"
    )
    weight_idx = ((F.col("number") - 1) % len(weight_cycle)).cast("int")
    return numbered_sources.select(
        "source",
        F.get(F.lit([float(weight) for weight in weight_cycle]), weight_idx).alias(
            "weight"
        ),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` times the corpus word count using ``weights``, a table of ``source`` and ``weight``.

    No source is read more than ``max_epochs`` times; any shortfall is redistributed among the others by weight. Each
    source contributes its target, rounded to a whole word, so its last block may be partial and end mid-document.

    Null or empty text has size 0 and is never sampled. Long text spans multiple blocks. A null source is treated like
    any other, and a source without a positive weight contributes nothing. Duplicate rows and rows with null ids count
    as separate documents. The plan depends on the rows and ``seed``, not on partitioning. Other columns are ignored.
    Empty input gives an empty mix.
    """
    source_key = _source_join_key()
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    row_no = F.monotonically_increasing_id().alias("row_no")
    doc_sizes = materialize(
        docs.select(row_no, row_key("text", "source"), "source", source_key, word_count)
    )

    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(source_key)
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    targets = _with_targets(
        materialize(source_sizes.join(source_weights, "origin", "left")),
        budget,
        max_epochs,
    )
    quotas = targets.withColumn("quota", F.round("target").cast("long"))
    quotas = quotas.withColumn(
        "n_blocks", integer_divide(F.col("quota") + block_words - 1, block_words)
    )
    running_total_cols = {
        "blocks_end": "n_blocks",
        "words_end": "source_size",
        "source_no": "one",
    }
    sources, totals = with_running_totals(
        quotas.withColumn("one", F.lit(1)), ["origin"], running_total_cols
    )
    sources = materialize(sources)

    sized_docs = skew_join(doc_sizes, sources, "origin")
    slots = _assign_slots(sources, totals["blocks_end"], totals["source_no"])
    schedule = _split_into_blocks(sized_docs, max_epochs, block_words, seed).join(
        slots, ["source_no", "block"]
    )
    columns = (
        "slot",
        "offset",
        "source",
        "doc_id",
        "epoch",
        "first_word",
        "n_words",
        "size",
        "row_no",
    )
    return MixPlan(docs, sized_docs, schedule.select(*columns), seed)


def golden_ratio_stride(n_slots: int) -> int:
    """Return the stride near ``n_slots`` divided by the golden ratio that spreads points most evenly.

    The stride is coprime to ``n_slots``, so its multiples visit every residue once. Smaller terms in the continued
    fraction of ``stride / n_slots`` mean lower discrepancy.
    """

    def sum_partial_quotients(divisor: int) -> int:
        total, dividend = 0, n_slots
        while divisor:
            total, dividend, divisor = (
                total + dividend // divisor,
                divisor,
                dividend % divisor,
            )
        return total

    ideal_stride = round(n_slots * _INVERSE_GOLDEN_RATIO)
    candidates = range(
        max(ideal_stride - _NUM_STEP_CANDIDATES, 1), ideal_stride + _NUM_STEP_CANDIDATES
    )
    coprime_strides = (
        stride for stride in candidates if math.gcd(stride, n_slots) == 1
    )
    return min(
        coprime_strides,
        key=lambda stride: (sum_partial_quotients(stride), abs(stride - ideal_stride)),
    )


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make it a null-safe join key."""
    return F.struct("source").alias("origin")


def _shuffle_sort_key(seed: int, epoch: Column, key: Column) -> Column:
    """Return the hash that determines a document's position in an epoch's random order."""
    return F.xxhash64(F.lit(seed), epoch, key).alias("draw")


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` word count: its weight times a common scale factor, capped at its capacity.

    This is water-filling: sources are exhausted in order of size per unit weight. Assuming that the first k are
    exhausted gives one candidate scale for each k. No candidate exceeds the true scale and the correct k attains it,
    so the true scale is their maximum.
    """
    budget_words = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
    weighted_sources = sources.dropna(subset="weight").withColumn(
        "reach", F.col("source_size") / F.col("weight")
    )
    running_total_cols = {"lasting_size": "source_size", "lasting_weight": "weight"}
    cumulative, totals = with_running_totals(
        weighted_sources, [F.desc("reach"), "origin"], running_total_cols
    )
    exhausted_words = max_epochs * (totals["lasting_size"] - F.col("lasting_size"))
    scale = (
        cumulative.agg(
            F.max((budget_words - exhausted_words) / F.col("lasting_weight"))
        ).first()[0]
        or 0.0
    )
    target = F.least(
        F.coalesce("weight", F.lit(0.0)) * scale,
        (max_epochs * F.col("source_size")).cast("double"),
    )
    return sources.withColumn("target", target)


def _assign_slots(sources: DataFrame, n_slots: int, n_sources: int) -> DataFrame:
    """Assign each ``slot`` a source and a ``block``, which is the slot's rank among that source's slots."""
    point = (
        F.col("id").cast("decimal(19)") * golden_ratio_stride(n_slots) % max(n_slots, 1)
    )
    points = sources.sparkSession.range(n_slots).select(
        F.col("id").alias("slot"), point.cast("long").alias("point")
    )
    # Bin the points into cells to turn the point-in-interval range join into an equi-join.
    cell_width = n_slots // (_CELLS_PER_SOURCE * max(n_sources, 1)) + 1
    first = F.col("blocks_end") - F.col("n_blocks")
    last = F.col("blocks_end") - 1
    cells = F.explode(
        F.sequence(integer_divide(first, cell_width), integer_divide(last, cell_width))
    ).alias("cell")
    intervals = sources.filter("n_blocks > 0").select(
        "source_no", first.alias("first"), last.alias("last"), cells
    )
    candidates = skew_join(
        points.withColumn("cell", integer_divide(F.col("point"), cell_width)),
        intervals,
        "cell",
    )
    slots = candidates.filter("point BETWEEN first AND last").select(
        "source_no", "slot", "first"
    )
    ranked, _ = with_row_number(slots, ["source_no", "slot"], "number")
    return ranked.select(
        "source_no", "slot", (F.col("number") - 1 - F.col("first")).alias("block")
    )


def _split_into_blocks(
    sized_docs: DataFrame, max_epochs: int, block_words: int, seed: int
) -> DataFrame:
    """Split documents into the segments that make up each ``block`` of their source, up to the source's quota."""
    doc_epochs = sized_docs.filter("size > 0").select(
        *("row_no", "row_key", "source", "source_no", "size", "quota"),
        (max_epochs * (F.col("words_end") - F.col("source_size"))).alias(
            "source_start"
        ),
        F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))).alias("epoch"),
    )
    with_sort_keys = doc_epochs.withColumn(
        "draw", _shuffle_sort_key(seed, F.col("epoch"), F.col("row_key"))
    )
    cumulative, _ = with_running_totals(
        with_sort_keys, ["source_no", "epoch", "draw", "row_no"], {"so_far": "size"}
    )

    doc_start = F.col("so_far") - F.col("size") - F.col("source_start")
    doc_end = F.least(doc_start + F.col("size"), "quota")
    blocks = F.explode(
        F.sequence(
            integer_divide(doc_start, block_words),
            integer_divide(doc_end - 1, block_words),
        )
    )
    block_start = F.col("block") * block_words
    segment_start = F.greatest(doc_start, block_start)
    return (
        cumulative.filter(doc_start < doc_end)
        .withColumn("block", blocks)
        .select(
            *(
                "source_no",
                "block",
                "source",
                "row_key.doc_id",
                "row_no",
                "size",
                "epoch",
            ),
            (segment_start - block_start).alias("offset"),
            (segment_start - doc_start).alias("first_word"),
            (F.least(doc_end, block_start + block_words) - segment_start).alias(
                "n_words"
            ),
        )
    )

"""Document scoring by cross-entropy difference (Moore and Lewis, ACL 2010).

One n-gram model is trained on a target corpus and another on all documents. Both use the same order, smoothing and
tokenizer vocabulary, and the larger corpus's counts are scaled to the size of the smaller one, so that neither model
is sharper just because it has more training data. N-grams are not pruned. The models stay distributed as DataFrames;
each block of documents receives only the losses of the n-grams it contains.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import to_binary_array, lengths_to_offsets, map_texts
from tillhouse.llm.columns import doc_id, integer_divide, text_or_empty
from tillhouse.llm.tokens import encode, get_vocabulary_size
from tillhouse.operators.joins import skew_join
from tillhouse.sources.scratch import materialize

_MODELS = ("target", "background")


def cross_entropy_difference(
    docs_df: DataFrame,
    target_df: DataFrame,
    tokenizer: str,
    order: int = 2,
    smoothing: float = 50.0,
) -> DataFrame:
    """Compute ``n_tokens``, ``target_loss``, ``background_loss`` (in bits per token) and ``score`` for each document.

    ``score`` is the target loss minus the background loss; lower means more similar to ``target_df``. Each n-gram order
    backs off to the next lower one, weighted as ``smoothing`` pseudo-counts; unigrams back off to a uniform prior.

    Every text ends in a boundary token that is also scored, so null or empty texts have one token. Long texts are not
    truncated. Duplicate rows and null ids are counted and scored like any other row, and identical texts get the same
    score. With an empty target, both models are uniform and all scores are 0. Other columns are ignored. Empty input
    produces empty output.
    """
    encoder = _NgramEncoder(get_vocabulary_size(tokenizer) + 1, order)
    blocks_df = materialize(
        _tokenize_blocks(docs_df.select(doc_id(), text_or_empty()), tokenizer, encoder),
        compression="zstd",
    )
    block_counts_df = materialize(_count_ngrams(blocks_df, encoder))
    target_texts_df = target_df.select(
        F.lit(None).cast("long").alias("doc_id"), text_or_empty()
    )
    target_counts_df = _count_ngrams(
        _tokenize_blocks(target_texts_df, tokenizer, encoder), encoder
    )

    combined_df = target_counts_df.selectExpr(
        "gram", "count AS target", "0L AS background"
    )
    combined_df = combined_df.union(
        block_counts_df.selectExpr("gram", "0L AS target", "count AS background")
    )
    counts_df = materialize(
        combined_df.groupBy("gram").agg(
            *(F.sum(model).alias(model) for model in _MODELS)
        )
    )
    block_losses_df = skew_join(
        block_counts_df.drop("count"),
        _compute_ngram_losses(counts_df, encoder, smoothing),
        "gram",
    )

    def score_block(documents: pa.Table, losses: pa.Table) -> pa.Table:
        ngrams, offsets = encoder.grams(documents["ids"])
        loss_idx = pc.index_in(ngrams, value_set=losses["gram"]).to_numpy()
        n_tokens = np.diff(offsets)
        mean_losses = {
            f"{model}_loss": np.add.reduceat(
                losses[model].to_numpy()[loss_idx], offsets[:-1]
            )
            / n_tokens
            for model in _MODELS
        }
        return pa.table(
            {"doc_id": documents["doc_id"], "n_tokens": n_tokens, **mean_losses}
        )

    schema = "doc_id long, n_tokens long, target_loss double, background_loss double"
    scored_df = (
        blocks_df.groupBy("block")
        .cogroup(block_losses_df.groupBy("block"))
        .applyInArrow(score_block, schema)
    )
    return scored_df.withColumn(
        "score", F.col("target_loss") - F.col("background_loss")
    )


class _NgramEncoder:
    """Encodes an n-gram as a base-``size`` integer with token ids as digits. The highest id is the boundary token."""

    def __init__(self, size: int, order: int) -> None:
        if order < 1 or size**order >= 2**63:
            raise ValueError(
                f"n-grams of order {order} over {size} ids do not fit into 63 bits"
            )
        self.size = size
        self.order = order
        self.boundary = size - 1
        self.id_type = np.min_scalar_type(size)

    def grams(self, packed_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the encoded n-gram ending at each token, and the per-document offsets."""
        token_ids = np.frombuffer(b"".join(packed_ids.to_pylist()), self.id_type)
        offsets = lengths_to_offsets(
            pc.binary_length(packed_ids).to_numpy() // token_ids.itemsize
        )
        ngrams = token_ids.astype(np.int64)
        for lag in range(1, self.order):
            token_ids = np.roll(token_ids, 1)
            token_ids[offsets[:-1]] = self.boundary
            ngrams += token_ids * np.int64(self.size**lag)
        return ngrams, offsets


def _tokenize_blocks(
    texts_df: DataFrame, tokenizer: str, encoder: _NgramEncoder
) -> DataFrame:
    """Tokenize documents into ``ids``, tagging each batch of a few megabytes with a random ``block`` id."""

    def tokenize_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = encode(batch["text"], tokenizer, encoder.boundary)
        block_ids = np.full(len(batch), uuid.uuid4().int % 2**62)
        return pa.record_batch(
            {
                "block": block_ids,
                "doc_id": batch["doc_id"],
                "ids": to_binary_array(ids.astype(encoder.id_type), offsets),
            }
        )

    return map_texts(texts_df, tokenize_batch, "block long, doc_id long, ids binary")


def _count_ngrams(blocks_df: DataFrame, encoder: _NgramEncoder) -> DataFrame:
    """Pre-aggregate n-gram counts, so even the most frequent n-gram is shuffled only once or twice per block."""

    def count_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id in pc.unique(batch["block"]):
                all_ngrams, _ = encoder.grams(
                    batch["ids"].filter(pc.equal(batch["block"], block_id))
                )
                ngrams, counts = np.unique(all_ngrams, return_counts=True)
                yield pa.record_batch(
                    {
                        "block": pa.repeat(block_id, len(ngrams)),
                        "gram": ngrams,
                        "count": counts,
                    }
                )

    return blocks_df.select("block", "ids").mapInArrow(
        count_per_block, "block long, gram long, count long"
    )


def _compute_ngram_losses(
    counts_df: DataFrame, encoder: _NgramEncoder, smoothing: float
) -> DataFrame:
    """Compute the negative log probability, in bits, of each counted n-gram's last token under both models."""
    corpus_sizes = (
        counts_df.agg(*(F.sum(model).alias(model) for model in _MODELS))
        .fillna(0)
        .first()
    )
    scales = {
        model: min(corpus_sizes) / max(corpus_sizes[model], 1) for model in _MODELS
    }
    probs_df = None
    for order in range(1, encoder.order + 1):
        ngrams_df = counts_df.groupBy(
            (F.col("gram") % encoder.size**order).alias("gram")
        )
        ngrams_df = ngrams_df.agg(*(F.sum(model).alias(model) for model in _MODELS))
        ngrams_df = ngrams_df.withColumn(
            "context", integer_divide(F.col("gram"), encoder.size)
        )
        contexts_df = ngrams_df.groupBy("context").agg(
            *(F.sum(model).alias(f"{model}_context") for model in _MODELS)
        )
        ngrams_df = skew_join(ngrams_df, contexts_df, "context")
        if probs_df is None:
            ngrams_df = ngrams_df.withColumns(
                {f"{model}_shorter": F.lit(1 / encoder.size) for model in _MODELS}
            )
        else:
            backoff_df = probs_df.toDF(
                "shorter", *(f"{model}_shorter" for model in _MODELS)
            )
            backoff_ngram = F.col("gram") % encoder.size ** (order - 1)
            ngrams_df = skew_join(
                ngrams_df.withColumn("shorter", backoff_ngram), backoff_df, "shorter"
            )
        smoothed_probs = {
            model: (scale * F.col(model) + smoothing * F.col(f"{model}_shorter"))
            / (scale * F.col(f"{model}_context") + smoothing)
            for model, scale in scales.items()
        }
        probs_df = ngrams_df.withColumns(smoothed_probs).select("gram", *_MODELS)
    return probs_df.withColumns({model: -F.log2(model) for model in _MODELS})

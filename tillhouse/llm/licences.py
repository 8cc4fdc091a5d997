"""Scan documents for licence notices.

A trained classifier labels each paragraph with a licence family or as unknown. A prediction is confirmed if the
paragraph also contains most of the wording of one of that family's templates. The scan requires no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import licence_notices
from tillhouse.llm.batches import map_texts, to_list_array, flatten_lists
from tillhouse.llm.columns import doc_id, text_or_empty
from tillhouse.llm.licence_model import (
    UNKNOWN,
    LicenceModel,
    fit_licence_model,
    softmax,
)
from tillhouse.llm.sampling import sample_rows

MIN_MATCH = 0.7

# A line break ends a paragraph unless the line looks hard-wrapped: 50 or more characters that do not end a sentence.
_PARAGRAPH_END_PATTERN = r"\n(?<![^\n]{49}[^.!?\r\n]\n)(?<![^\n]{49}[^.!?\r\n]\r\n)"
_NOTICE_SCHEMA = "struct<paragraph: long, family: string, probability: double, template_match: double>"
_MAX_EXAMPLE_CHARS = 4000


def train_licence_model(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    sample_size: int = 2000,
    seed: int = 0,
) -> LicenceModel:
    """Train the classifier on ``templates``, ``(family, text)`` pairs that default to those in :mod:`licence_notices`.

    Negative examples come from at most ``sample_size`` random paragraphs of up to 4,000 characters, one per
    document. If the corpus is empty, only the built-in hard negatives are used.
    """
    paragraphs = F.split("text", _PARAGRAPH_END_PATTERN)
    paragraph = F.get(paragraphs, F.pmod(F.hash("doc_id"), F.size(paragraphs))).alias(
        "paragraph"
    )
    sample = sample_rows(
        docs.select(doc_id(), paragraph), sample_size, ["doc_id"], seed
    )
    negatives = sorted(
        row.paragraph
        for row in sample.filter(F.length("paragraph") <= _MAX_EXAMPLE_CHARS).collect()
    )
    return fit_licence_model(
        docs.sparkSession,
        templates or licence_notices.templates(),
        negatives,
        MIN_MATCH,
        seed,
    )


def scan_licences(
    docs: DataFrame, model: LicenceModel, min_match: float = MIN_MATCH
) -> DataFrame:
    """Return one row per document with its ``licence`` family (or ``unknown``) and the supporting evidence.

    ``notices`` lists every paragraph (zero-indexed) for which the classifier predicts a family rather than unknown.
    A notice is confirmed if its ``template_match`` is at least ``min_match``. ``families`` is a comma-separated list
    of the confirmed families. ``licence``, ``probability`` and ``template_match`` come from the most probable
    confirmed notice, with ties going to the earliest.

    Null or empty text counts as one empty paragraph and is labelled unknown. Long text is not truncated. Duplicate
    rows and rows with null ids each produce an output row. Other columns are ignored. Empty input gives empty output.
    """

    def scan_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        split = re.compile(_PARAGRAPH_END_PATTERN).split
        paragraphs, doc_offsets = flatten_lists(
            pa.array(map(split, batch["text"].to_pylist()), pa.list_(pa.string()))
        )
        feature_ids, offsets = model.features.of(paragraphs)
        probabilities = softmax(model.logits(feature_ids, offsets))
        notice_idx = np.flatnonzero(probabilities.argmax(axis=1))
        labels = probabilities[notice_idx].argmax(axis=1)
        match_scores = [
            model.template_match(feature_ids[offsets[i] : offsets[i + 1]], label)
            for i, label in zip(notice_idx, labels)
        ]
        fields = {
            "paragraph": pa.array(
                notice_idx
                - doc_offsets[
                    np.searchsorted(doc_offsets, notice_idx, side="right") - 1
                ]
            ),
            "family": pa.array(model.families).take(labels),
            "probability": pa.array(probabilities[notice_idx, labels]),
            "template_match": pa.array(match_scores, pa.float64()),
        }
        notices = to_list_array(
            pa.StructArray.from_arrays(fields.values(), list(fields)),
            np.searchsorted(notice_idx, doc_offsets),
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_paragraphs": np.diff(doc_offsets),
                "notices": notices,
            }
        )

    schema = f"doc_id long, n_paragraphs long, notices array<{_NOTICE_SCHEMA}>"
    scanned = map_texts(docs.select(doc_id(), text_or_empty()), scan_batch, schema)
    confirmed = F.filter(
        "notices", lambda notice: notice["template_match"] >= min_match
    )
    probabilities = confirmed["probability"]
    best_notice = F.get(
        confirmed,
        F.array_position(probabilities, F.array_max(probabilities)).cast("int") - 1,
    )
    return scanned.select(
        "doc_id",
        F.coalesce(best_notice["family"], F.lit(UNKNOWN)).alias("licence"),
        best_notice["probability"].alias("probability"),
        best_notice["template_match"].alias("template_match"),
        F.array_join(F.sort_array(F.array_distinct(confirmed["family"])), ",").alias(
            "families"
        ),
        "n_paragraphs",
        "notices",
    )

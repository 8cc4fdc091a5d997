"""Multinomial logistic regression over sparse word n-grams that predicts a paragraph's licence family."""

from __future__ import annotations

import random
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import SparkSession

from tillhouse.llm import licence_notices
from tillhouse.llm.batches import lengths_to_offsets, flatten_lists

UNKNOWN = "unknown"

_MAX_NGRAM_SIZE = 3
_VARIANTS_PER_TEMPLATE = 24
_WORD_DROPOUT_RATE = 0.04
_HOLDOUT_FRACTION = 0.2
# Table for bytes.translate: lowercases A-Z and maps non-alphanumeric ASCII characters to a space.
_NORMALIZATION_TABLE = bytes(
    ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)
) + bytes(range(128, 256))


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase the texts, replace punctuation with spaces and standardize the spelling of "license"."""
    texts = texts.cast(pa.string())
    validity, offsets, data = texts.buffers()
    translated = pa.py_buffer(bytes(data or b"").translate(_NORMALIZATION_TABLE))
    lowercased = pa.Array.from_buffers(
        pa.string(), len(texts), [validity, offsets, translated], offset=texts.offset
    )
    return pc.ascii_trim_whitespace(
        pc.replace_substring(lowercased, "licence", "license")
    )


class NgramVectorizer:
    """Builds a word n-gram vocabulary from a corpus and encodes texts as binary presence features.

    Features are not normalized by text length, so a notice is still detected inside a long paragraph.
    """

    def __init__(self, corpus: Sequence[str]) -> None:
        self._words = pc.unique(
            pc.list_flatten(
                pc.ascii_split_whitespace(normalize_texts(pa.array(corpus)))
            )
        )
        self._codes = np.unique(self._grams(pa.array(corpus))[1])

    def __len__(self) -> int:
        return len(self._codes)

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return features in CSR layout: each text's sorted feature indices, concatenated, and the per-text offsets."""
        text_idx, codes = self._grams(texts)
        feature_idx = np.minimum(np.searchsorted(self._codes, codes), len(self) - 1)
        flat_idx = np.sort(
            (text_idx * len(self) + feature_idx)[self._codes[feature_idx] == codes]
        )
        text_idx, feature_idx = np.divmod(
            flat_idx[np.diff(flat_idx, prepend=-1) > 0], len(self)
        )
        return feature_idx, lengths_to_offsets(
            np.bincount(text_idx, minlength=len(texts))
        )

    def _grams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and code of each n-gram of known words. A code's digits are the word indices plus 1."""
        words, offsets = flatten_lists(
            pc.ascii_split_whitespace(normalize_texts(texts))
        )
        word_ids = np.append(
            pc.index_in(words, value_set=self._words).fill_null(-1).to_numpy() + 1, 0
        )
        end_idx = np.flatnonzero(word_ids)
        text_idx = [np.searchsorted(offsets, end_idx, side="right") - 1]
        codes = [word_ids[end_idx].astype(np.int64)]
        for _ in range(_MAX_NGRAM_SIZE - 1):
            can_extend = (word_ids[end_idx + 1] > 0) & (
                end_idx + 1 < offsets[text_idx[-1] + 1]
            )
            end_idx = end_idx[can_extend] + 1
            text_idx.append(text_idx[-1][can_extend])
            codes.append(
                codes[-1][can_extend] * (len(self._words) + 1) + word_ids[end_idx]
            )
        return np.concatenate(text_idx), np.concatenate(codes)


@dataclass(frozen=True)
class LicenceModel:
    """Licence classifier and its templates. Class 0 is ``UNKNOWN``. Model size depends only on the templates."""

    families: tuple[str, ...]
    features: NgramVectorizer
    template_classes: np.ndarray
    template_shares: np.ndarray
    weights: np.ndarray | None = None
    intercepts: np.ndarray | None = None

    def logits(self, feature_idx: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Compute logits of shape (n_texts, n_classes) from the output of :meth:`NgramVectorizer.of`."""
        text_idx = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        class_scores = [
            np.bincount(text_idx, weights[feature_idx], len(offsets) - 1)
            for weights in self.weights
        ]
        return np.column_stack(class_scores) + self.intercepts

    def template_match(
        self, feature_idx: np.ndarray, family: int | None = None
    ) -> float:
        """Return the highest fraction of any template's n-grams found in a text, optionally within one family."""
        coverage = self.template_shares[:, feature_idx].sum(axis=1)
        return round(
            float(
                (
                    coverage
                    if family is None
                    else coverage[self.template_classes == family]
                ).max()
            ),
            6,
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to class probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_licence_model(
    spark: SparkSession,
    templates: Sequence[tuple[str, str]],
    unlabelled: Sequence[str],
    max_match: float,
    seed: int,
) -> LicenceModel:
    """Train on augmented ``templates``, using hard negatives and ``unlabelled`` paragraphs for the unknown class.

    Unlabelled paragraphs may contain notices, so those with a template match of ``max_match`` or more are excluded. A
    fifth of the examples is held out for probability calibration.
    """
    families = (UNKNOWN, *dict.fromkeys(family for family, _ in templates))
    template_texts = [text for _, text in templates]
    vectorizer = NgramVectorizer(
        [
            *template_texts,
            *licence_notices.NOTICE_PREFIXES,
            *licence_notices.NOTICE_SUFFIXES,
            *licence_notices.HARD_NEGATIVES,
        ]
    )
    shares = np.zeros((len(templates), len(vectorizer)))
    for row, feature_idx in zip(
        shares, _extract_features_per_text(vectorizer, template_texts)
    ):
        row[feature_idx] = 1 / len(feature_idx)
    model = LicenceModel(
        families,
        vectorizer,
        np.array([families.index(family) for family, _ in templates]),
        shares,
    )

    match_scores = map(
        model.template_match, _extract_features_per_text(vectorizer, unlabelled)
    )
    negatives = [
        text for text, score in zip(unlabelled, match_scores) if score < max_match
    ]
    examples = _generate_training_examples(templates, negatives, random.Random(seed))
    labels = np.array([families.index(family) for family, _ in examples])
    texts = [text for _, text in examples]
    n_holdout = int(len(examples) * _HOLDOUT_FRACTION)
    vectors = (
        Vectors.sparse(len(vectorizer), idx, np.ones(len(idx)))
        for idx in _extract_features_per_text(vectorizer, texts[n_holdout:])
    )
    train_df = spark.createDataFrame(
        list(zip(labels[n_holdout:].tolist(), vectors)), ["label", "features"]
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=2e-4, standardization=False, maxIter=40
    )
    fitted = estimator.fit(train_df.coalesce(1))
    model = replace(
        model,
        weights=fitted.coefficientMatrix.toArray(),
        intercepts=fitted.interceptVector.toArray(),
    )
    return _calibrate(model, texts[:n_holdout], labels[:n_holdout])


def _generate_training_examples(
    templates: Sequence[tuple[str, str]], negatives: list[str], rng: random.Random
) -> list[tuple[str, str]]:
    """Generate shuffled, labelled examples: texts augmented with word dropout and random context, plus negatives."""

    def augment(text: str) -> str:
        prefix = rng.choice(["", rng.choice(licence_notices.NOTICE_PREFIXES)])
        suffix = rng.choice(["", rng.choice(licence_notices.NOTICE_SUFFIXES)])
        words = [word for word in text.split() if rng.random() > _WORD_DROPOUT_RATE]
        return " ".join(
            [rng.choice(["", rng.choice(negatives or [""])]), prefix, *words, suffix]
        )

    base_examples = [
        *templates,
        *((UNKNOWN, text) for text in ("", *licence_notices.HARD_NEGATIVES)),
    ]
    examples = [
        (family, augment(text))
        for family, text in base_examples
        for _ in range(_VARIANTS_PER_TEMPLATE)
    ]
    examples += [(UNKNOWN, text) for text in negatives]
    rng.shuffle(examples)
    return examples


def _calibrate(
    model: LicenceModel, texts: list[str], labels: np.ndarray
) -> LicenceModel:
    """Calibrate the model by grid search for the temperature and unknown-class bias that minimize holdout log loss."""
    logits = model.logits(*model.features.of(pa.array(texts)))
    is_unknown = np.arange(len(model.families)) == 0

    def log_loss(params: tuple[float, float]) -> float:
        temperature, bias = params
        return -np.log(
            softmax(logits / temperature + bias * is_unknown)[
                np.arange(len(labels)), labels
            ]
        ).mean()

    temperature, bias = min(
        product(np.geomspace(0.25, 4, 17), np.linspace(-3, 3, 13)), key=log_loss
    )
    intercepts = model.intercepts / temperature + bias * is_unknown
    return replace(model, weights=model.weights / temperature, intercepts=intercepts)


def _extract_features_per_text(
    vectorizer: NgramVectorizer, texts: Sequence[str]
) -> list[np.ndarray]:
    feature_idx, offsets = vectorizer.of(pa.array(texts, pa.string()))
    return [feature_idx[start:end] for start, end in zip(offsets, offsets[1:])]

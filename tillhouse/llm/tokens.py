"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.batches import (
    lengths_to_offsets,
    to_list_array,
    split_words,
    flatten_lists,
)

# A worker clears its cache once it exceeds this many words (about 70 MB). This affects speed, never the token ids.
_WORD_CACHE_SIZE = 2_000_000
_WORDS_PER_CALL = 256
_PROBE_TEXT = " It's  a Test,\tof 12\nspaced wörds . "


def resolve_tokenizer_path(
    filename: str = "word_bpe_49k.json", directory: str | None = None
) -> str:
    """Return the path to a vocabulary file, by default in ``$TOKENIZER_DIR``. It must be readable by every executor."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def encode(texts: pa.Array, path: str, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize texts, appending ``end_id`` to each, and return the flattened token ids and per-text offsets."""
    ids, offsets = _get_encoder(path).encode(texts)
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def get_vocabulary_size(path: str) -> int:
    """Return the tokenizer's vocabulary size."""
    return _get_encoder(path).tokenizer.get_vocab_size()


class CachingEncoder:
    """A faster, cached encoder that returns the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    If a tokenizer drops whitespace, encoding a text is equivalent to encoding its words separately. Most words in a
    corpus repeat, so each is encoded once per worker and cached. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, path: str, remembered_words: int = _WORD_CACHE_SIZE) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        text_ids, word_ids = (
            self._encode_texts(parts).flatten()
            for parts in ([_PROBE_TEXT], _PROBE_TEXT.split())
        )
        self._drops_white_space = text_ids.equals(word_ids)
        self._remembered_words = remembered_words
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the per-text offsets into that array."""
        if not self._drops_white_space:
            ids, offsets = flatten_lists(self._encode_texts(texts.to_pylist()))
            return ids.to_numpy(), offsets
        unique_words, word_indices, text_offsets = split_words(texts)
        ids, word_offsets = flatten_lists(
            self._ids_of(unique_words.cast(pa.string())).take(word_indices)
        )
        return ids.to_numpy(), word_offsets[text_offsets]

    def _ids_of(self, unique_words: pa.Array) -> pa.ListArray:
        if len(self._words) > self._remembered_words:
            self._forget()
        input_indices = (
            pc.index_in(self._words, value_set=unique_words).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[input_indices[cache_hits]] = cache_hits
        is_cache_miss = cache_indices < 0
        if is_cache_miss.any():
            new_words = unique_words.filter(is_cache_miss)
            cache_indices[is_cache_miss] = len(self._words) + np.arange(len(new_words))
            starts = range(0, len(new_words), _WORDS_PER_CALL)
            new_ids = [
                self._encode_words(new_words.slice(start, _WORDS_PER_CALL).to_pylist())
                for start in starts
            ]
            self._words, self._ids = pa.concat_arrays(
                [self._words, new_words]
            ), pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        """Encode the joined words and split the tokens by offset, which is much faster than one call per word."""
        encoding = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        token_starts = [start for start, _ in encoding.offsets]
        word_starts = lengths_to_offsets([len(w) + 1 for w in words])
        return to_list_array(
            np.array(encoding.ids, np.int32), np.searchsorted(token_starts, word_starts)
        )

    def _encode_texts(self, texts: list[str]) -> pa.ListArray:
        encodings = (
            self.tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        return pa.array(
            [np.array(encoding.ids, np.int32) for encoding in encodings],
            pa.list_(pa.int32()),
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )


@lru_cache(maxsize=1)
def _get_encoder(path: str) -> CachingEncoder:
    return CachingEncoder(path)

import random
from collections import Counter
from itertools import accumulate
from unicodedata import combining, normalize

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import orc

from tests.llm.corpus import (
    checksum,
    documents,
    edge_case_rows,
    generate_text,
    token_ids,
    write_corpus,
)
from tillhouse.llm import batches, queries
from tillhouse.llm.token_store import read_token_store, write_token_store
from tillhouse.llm.tokens import CachingEncoder, resolve_tokenizer_path


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_tokenizer_regardless_of_cache_state(name):
    rng = random.Random(0)
    encoder = CachingEncoder(resolve_tokenizer_path(name), remembered_words=300)
    # Deliberately garbled texts.
    fragments = [
        *"abST'.,!7 \t\n\r\x0b\x1c\x85 ̸́<Σİß😀\x00",
        "'re",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "ing",
    ]
    for _ in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(50)
        ]
        ids, offsets = encoder.encode(pa.array(["skipped", *texts]).slice(1))
        assert [[*tokens, 0] for tokens in np.split(ids, offsets[1:-1])] == [
            token_ids(text, 0, name) for text in texts
        ]
    assert [array.tolist() for array in encoder.encode(pa.array(["", " "]))][
        0
    ] == token_ids(" ", 0, name)[:-1]


def test_word_boundaries_are_preserved_when_normalization_changes_length():
    rng = random.Random(1)
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x1E000)])
    edge_case_chars = [
        c for c in characters if combining(c) or c.isspace() or normalize("NFC", c) != c
    ]
    alphabet = [*edge_case_chars, *" aİᄀ" * 400, *"\u1161\u11a8\u0344\u0f73" * 50]
    texts = ["".join(rng.choices(alphabet, k=40)) for _ in range(3000)]
    ids, offsets = CachingEncoder(resolve_tokenizer_path()).encode(pa.array(texts))
    assert [[*tokens, 0] for tokens in np.split(ids, offsets[1:-1])] == [
        token_ids(text, 0) for text in texts
    ]


def test_batch_slices_contain_each_row_exactly_once(monkeypatch):
    monkeypatch.setattr(batches, "_SLICE_BYTES", 100)
    texts = ["", "x" * 1000, *["y" * 30] * 20, "", ""]
    slices = [
        chunk["text"].to_pylist()
        for chunk in batches._slice_batch(pa.record_batch({"text": texts}))
    ]
    assert sum(slices, []) == texts and all(
        len("".join(chunk)) - max(map(len, chunk)) <= 100 for chunk in slices
    )


def test_stored_token_digests_match_brute_force(spark, tmp_path):
    rows = [
        (n * 7 % 300, generate_text(n, n % 50), "s") for n in range(300)
    ] + edge_case_rows()
    actual = (
        queries.stored_token_ids(spark, write_corpus(tmp_path, rows))
        .orderBy("start")
        .collect()
    )
    encoded = [(doc_id, token_ids(text, 2)) for doc_id, text, _ in rows]
    expected = Counter((doc_id, len(ids), checksum(ids)) for doc_id, ids in encoded)
    assert (
        Counter((row.doc_id, row.n_tokens, row.ids_crc32) for row in actual) == expected
    )
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual),
    ][:-1]
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    rows = [(10 * n, generate_text(n, 12), "s") for n in reversed(range(20_000))]
    path = tmp_path_factory.mktemp("tokens") / "store"
    write_token_store(
        documents(spark, rows),
        str(path),
        resolve_tokenizer_path(),
        end_id=2,
        stripe_bytes=1 << 16,
    )
    return path


def test_orc_files_are_sorted_by_doc_id_and_have_multiple_stripes(store):
    files = [orc.ORCFile(path) for path in sorted(store.glob("*.orc"))]
    table = pa.concat_tables(file.read() for file in files)
    assert table["doc_id"].to_pylist() == list(range(0, 200_000, 10))
    assert table["token_ids"][123].as_py() == token_ids(generate_text(123, 12), 2)
    assert sum(file.nstripes for file in files) > len(files)
    assert {(file.row_index_stride, file.file_version) for file in files} == {
        (1000, "0.12")
    }


def test_orc_files_are_split_across_input_partitions(spark, store, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "64k",
            "spark.sql.files.openCostInBytes": "1k",
        }
    )
    partition_count = (
        read_token_store(spark, str(store))
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
    )
    assert partition_count > len(list(store.glob("*.orc")))


@pytest.mark.parametrize("doc_id, found, scanned", [(51_230, 1, 1000), (51_235, 0, 0)])
def test_point_lookup_skips_row_groups_using_indexes_and_bloom_filters(
    spark, store, doc_id, found, scanned
):
    lookup_df = read_token_store(spark, str(store), [doc_id])
    assert len(lookup_df.collect()) == found
    scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == scanned

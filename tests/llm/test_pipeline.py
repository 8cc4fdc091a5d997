import inspect
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    keeps_extra_columns,
    edge_case_rows,
    generate_text,
    token_ids,
    extract_words,
    write_corpus,
)
from tillhouse.llm import queries

QUERIES = [
    query
    for _, query in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(query).parameters) == ["spark", "data_dir"]
]


def corpus():
    clean_rows = [(n, generate_text(n, 100), "abc"[n % 3]) for n in range(90)]
    # Synthetic rows: spam, a near-duplicate, and a text containing an email address.
    dirty_rows = [
        (100, "buy now " * 60, "a"),
        (101, generate_text(7, 100) + " more", "b"),
        (102, f"{generate_text('letter', 80)} ann@example.org", "c"),
    ]
    return (
        clean_rows
        + dirty_rows
        + [row for row in edge_case_rows() if row[0] != 9004]
        + [(9004, generate_text("long", 3000), "a")]
    )


@pytest.fixture(scope="module")
def work(spark, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty_corpus")
    for name, fields in {
        "embeddings": {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())},
        "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    }.items():
        pq.write_table(pa.schema(fields).empty_table(), empty_dir / f"{name}.parquet")
    data_dirs = {
        "empty": write_corpus(empty_dir, []),
        "full": write_corpus(tmp_path_factory.mktemp("corpus"), corpus()),
    }
    return lambda job, tables: job(spark, data_dirs[tables])


def stage_by_stage(spark, folder):
    docs = queries.read_documents(spark, folder)
    results = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        results.append(docs.collect())
    return results


@pytest.mark.parametrize("job, tables", [(stage_by_stage, "full")])
def test_each_stage_transforms_the_previous_stage_output(outcome, job, tables):
    filtered, deduplicated, redacted, mixed, packed = outcome
    assert all(map(keeps_extra_columns, (filtered, deduplicated, redacted, mixed)))
    edge_case_ids = [9004, 9007, 9009, None, -(2**63)]
    assert Counter(row.doc_id for row in filtered) == Counter(
        [*range(90), 101, 102, 9007, 9008, *edge_case_ids]
    )
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [*range(90), 102, *edge_case_ids]
    )
    assert {row.text for row in redacted} == {
        row.text.replace("ann@example.org", "[EMAIL]") for row in deduplicated
    }

    words_before, words_after = (
        sum(len(extract_words(row.text)) for row in rows) for rows in (redacted, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.1)
    assert set(mixed) <= set(redacted) and max(Counter(mixed).values()) == 2

    expected = Counter(
        (row.doc_id, tuple(ids[start : start + 4096]))
        for row, ids in ((row, token_ids(row.text, 1)) for row in mixed)
        for start in range(0, len(ids), 4096)
    )
    assert (
        Counter(
            (row.doc_id, tuple(np.frombuffer(row.token_ids, "<u4").tolist()))
            for row in packed
        )
        == expected
    )


@pytest.mark.parametrize("job, tables", [(corpus_pipeline.run, "full")])
def test_end_to_end_run_excludes_low_quality_and_duplicate_documents(
    outcome, job, tables
):
    packed_ids = {row.doc_id for row in outcome.collect()}
    assert len(packed_ids) > 60 and not packed_ids & {100, 101, 9001, 9008}


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("job", [*QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(outcome, job, tables):
    assert outcome.collect() == []

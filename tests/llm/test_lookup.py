import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    documents,
    formatted_plan,
    keeps_extra_columns,
    edge_case_rows,
)
from tests.support import physical_plan
from tillhouse.llm import lookup
from tillhouse.llm.columns import doc_id
from tillhouse.sources.scratch import materialize

JOIN_THRESHOLDS = {
    "broadcast": (1 << 20, 1 << 20),
    "screened": (0, 1 << 20),
    "shuffled": (0, 0),
}


@pytest.fixture(params=JOIN_THRESHOLDS)
def way(request, monkeypatch, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for name, threshold in zip(
        ("BROADCAST_BYTES", "FILTER_BYTES"), JOIN_THRESHOLDS[request.param]
    ):
        monkeypatch.setattr(lookup, name, threshold)


def test_all_join_strategies_return_the_same_rows(spark, way):
    rows = [(n, "text", "s") for n in range(300)] + edge_case_rows()
    values = {n: f"v{n}" for n in (*range(0, 600, 7), 9007, 9009)}
    docs = documents(spark, rows)
    lookup_df = spark.createDataFrame(
        [*values.items(), (None, "v")], "doc_id int, text string"
    )

    joined, value_col = lookup.join_lookup(docs, doc_id(), lookup_df)
    assert Counter(joined.select("doc_id", value_col).collect()) == Counter(
        (row[0], values.get(row[0])) for row in rows
    )
    for filter_fn, keep_matches in (
        (lookup.only_listed, True),
        (lookup.without_listed, False),
    ):
        actual = filter_fn(docs, doc_id(), lookup_df.select("doc_id")).collect()
        assert Counter(row[:3] for row in actual) == Counter(
            row for row in rows if (row[0] in values) == keep_matches
        )
        assert keeps_extra_columns(actual) and len(actual[0]) == len(docs.columns)
    prefiltered = Counter(
        row[:3]
        for row in lookup.prefilter_by_keys(
            docs, doc_id(), lookup_df.select("doc_id")
        ).collect()
    )
    assert (
        Counter(row for row in rows if row[0] in values) <= prefiltered <= Counter(rows)
    )


@pytest.mark.parametrize("way", ["screened"], indirect=True)
def test_unmatched_documents_bypass_the_shuffle(spark, way):
    docs = materialize(
        spark.range(200_000).select(
            F.col("id").alias("doc_id"), F.md5(F.hex("id")).alias("text")
        )
    )
    unmatched_df = lookup.without_listed(docs, doc_id(), spark.range(0, 200_000, 10))
    assert unmatched_df.toArrow().num_rows == 180_000
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([0-9.E+]+)", formatted_plan(unmatched_df)
    )
    assert 20_000 <= max(map(float, shuffle_row_counts)) < 25_000
    assert "NestedLoop" not in physical_plan(unmatched_df)

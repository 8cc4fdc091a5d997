"""Small corpora for the tests. All texts, addresses and numbers are synthetic."""

import random
import re
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from tillhouse.llm.tokens import resolve_tokenizer_path

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()})
# Names that could collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "size",
        "kept",
        "count",
        "row",
        "row_key",
        "row_no",
        "host",
        "weight",
        "target",
        "value",
        "start",
        "end",
    ),
    *(
        "node",
        "length",
        "offset",
        "shard",
        "slot",
        "spans",
        "copies",
        "_tag",
        "_range",
        "_position",
        "a.b",
    ),
)


def extract_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioubdkmt")
    return " ".join(
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(n_words)
    )


def edge_case_rows():
    """Return rows covering nulls, empty, blank, very long and non-ASCII texts, and duplicate texts, rows and ids."""
    return [
        (9001, None, "a"),
        (9002, "", None),
        (9003, " \t\r\n\x0b\x0c ", ""),
        (9004, generate_text("long", 60_000), "B"),
        (9005, "Ünï code 😀 é ́ΟΔΟΣ İ 漢字 x\x00y\x1cz it's <|endoftext|> 12", "😀"),
        (9006, "one", "￮"),
        (9007, generate_text("twice", 80), "a"),
        (9007, generate_text("twice", 80), "a"),
        (9008, generate_text("twice", 80), None),
        (9009, generate_text("first", 70), "a"),
        (9009, generate_text("second", 20), "a"),
        (None, generate_text("nameless", 90), "a"),
        (None, None, None),
        (-(2**63), generate_text("lowest", 55), "B"),
    ]


def to_arrow_table(rows):
    table = pa.table([[row[i] for row in rows] for i in range(3)], schema=SCHEMA)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(rows), pa.string()))
    return table


def documents(spark, rows):
    return spark.createDataFrame(to_arrow_table(rows)).repartition(3)


def write_corpus(data_dir, rows):
    """The rows as ``documents.parquet``, in three files."""
    (data_dir / "documents.parquet").mkdir()
    for part in range(3):
        pq.write_table(
            to_arrow_table(rows[part::3]),
            data_dir / "documents.parquet" / f"part-{part}.parquet",
        )
    return str(data_dir)


def keeps_extra_columns(rows):
    return all(row[name] == "extra" for row in rows for name in CONFLICTING_COLUMNS)


def formatted_plan(rows):
    return rows.sparkSession._jvm.PythonSQLUtils.explainString(
        rows._jdf.queryExecution(), "formatted"
    )


def token_ids(text, eos_token_id, name="word_bpe_49k.json"):
    return [
        *_load_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        eos_token_id,
    ]


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@cache
def _load_tokenizer(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))

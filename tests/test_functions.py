import statistics
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, collect_sorted_rows
from tillhouse.functions.csv_fields import parse_field, field_text, split_fields
from tillhouse.functions.text import plain_label, repair_id
from tillhouse.functions.thresholds import MOMENTS, Moments, SigmaRule, money_moments
from tillhouse.functions.times import (
    to_event_time,
    from_event_time,
    moment,
    time_bucket,
)


def apply_to_texts(spark, column_fn, texts):
    df = create_df(spark, [(text,) for text in texts], text="string")
    return dict(collect_sorted_rows(df.select("text", column_fn(F.col("text")))))


def test_splits_fields_on_unquoted_commas(spark):
    cases = {
        "a,b": ["a", "b"],
        " a , b ,": ["a", "b", None],
        '"a,b", " c " ,d': ["a,b", " c ", "d"],
        '"say ""hi""",""': ['say "hi"', None],
        '5" nail,x': ['5" nail', "x"],
        "\ta\t,b\\": ["\ta\t", "b\\"],
        ",,": [None, None, None],
        '"' + 'x,""' * 50_000 + '",y': ['x,"' * 50_000, "y"],
    }
    assert (
        apply_to_texts(
            spark, lambda line: F.transform(split_fields(line), field_text), cases
        )
        == cases
    )


@pytest.mark.parametrize(
    ("data_type", "accepted", "refused"),
    [
        (
            "date",
            {"2024-02-29": date(2024, 2, 29), "0001-01-01 23:59:59": date(1, 1, 1)},
            [
                "2023-02-29",
                "2025-1-1",
                "2025",
                "17/01/2025",
                "2025-01-01T00:00:00",
                "2025-01-01 24:00:00",
            ],
        ),
        (
            "timestamp_ntz",
            {
                "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
                "2025-03-09": datetime(2025, 3, 9),
            },
            ["2025-03-09 02:30", "2025-03-09 02:30:60", "2025-03-09 02:30:00Z", "now"],
        ),
        (
            "decimal(10,2)",
            {
                "19.995": Decimal(20),
                "-0.005": Decimal("-0.01"),
                "+7": Decimal(7),
                "0." + "4" * 60: Decimal("0.44"),
            },
            ["99999999.995", "1e3", "12,50", "$19.99", "NaN", "٣"],
        ),
        (
            "bigint",
            {"2.5": 3, "-2.5": -3, "007": 7, "9223372036854775807": 2**63 - 1},
            ["9223372036854775807.5", "9" * 50, "two", "0x10"],
        ),
    ],
)
def test_field_parsing_is_strict(spark, data_type, accepted, refused):
    cases = {**accepted, **dict.fromkeys(refused), None: None}
    assert (
        apply_to_texts(spark, lambda text: parse_field(text, data_type), cases) == cases
    )


def test_repair_id_only_changes_integers_formatted_as_decimals(spark):
    unchanged_ids = [
        None,
        "",
        "007",
        "7.5",
        "7.",
        ".0",
        "T7.0",
        "7.0 ",
        "7.0\n",
        "-7.0",
        "7.0.0",
        "٣.0",
    ]
    cases = {
        "7.0": "7",
        "70.00": "70",
        "007.0": "007",
        **{text: text for text in unchanged_ids},
    }
    assert apply_to_texts(spark, repair_id, cases) == cases


def test_labels_are_lowercased_and_trimmed(spark):
    cases = {" Toys ": "toys", "  ": None, None: None}
    assert apply_to_texts(spark, plain_label, cases) == cases


def test_sigma_thresholds_match_across_implementations(spark):
    groups = {
        "varied": ["1.00", "2.50", "10.00", None],
        "one": ["8.00"],
        "equal": ["0.10"] * 7,
        "large and close": ["99999999.98", "99999999.99", "99999999.97"],
    }
    rule = SigmaRule(sigmas=2, fallback=1.5)
    df = create_df(
        spark,
        [(name, x) for name, group in groups.items() for x in group],
        name="string",
        x="decimal(10,2)",
    )
    agg_df = (
        df.repartition(3)
        .groupBy("name")
        .agg(rule.aggregate("x").alias("direct"), *money_moments("x"))
    )

    for name, direct, from_moments, *moments in collect_sorted_rows(
        agg_df.select("name", "direct", rule.from_moments(), *MOMENTS)
    ):
        values = [Decimal(x) for x in groups[name] if x]
        mean = statistics.mean(values)
        expected = (
            mean + 2 * statistics.stdev(values)
            if len(set(values)) > 1
            else mean * Decimal("1.5")
        )
        actual = [direct, from_moments, rule.threshold_of(Moments(*map(int, moments)))]
        assert actual == pytest.approx([float(expected)] * 3, abs=1e-7)


def test_time_arithmetic_ignores_session_time_zone(spark):
    timestamps = [
        datetime(1, 1, 1),
        datetime(1969, 12, 31, 23, 59),
        datetime(2023, 3, 12, 2, 30),
        datetime.max,
    ]
    df = spark.range(1).select(
        F.explode(F.array(*map(moment, timestamps))).alias("time")
    )
    hour = timedelta(hours=1)
    result_df = df.withColumn("event", to_event_time("time")).select(
        from_event_time("event"), time_bucket("time", hour)
    )
    assert collect_sorted_rows(result_df) == [
        (ts, (ts - datetime.min) // hour) for ts in timestamps
    ]

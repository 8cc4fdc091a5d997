"""Tests for SCD Type 2 history, as-of lookups and sessionization against plain Python reference implementations."""

from datetime import date, datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, create_raw_df, collect_sorted_rows
from tillhouse.feeds import CUSTOMERS
from tillhouse.layers.dimensions import customer_history
from tillhouse.operators.history import get_versions_as_of, join_as_of_day
from tillhouse.operators.sessions import sessionize

BASE_TIME = datetime(2024, 3, 8)


def at_hour(hours):
    return BASE_TIME + timedelta(hours=hours)


def build_reference_history(raw_rows, null_is_a_change):
    versions = []
    for customer_id, name, city, signup_date, loaded_at in sorted(
        raw_rows, key=lambda row: (row[0], row[4])
    ):
        if not versions or versions[-1][0] != customer_id:
            versions.append(
                [customer_id, 1, name, city, signup_date, loaded_at, None, True]
            )
            continue
        _, version_number, current_name, current_city, *_ = versions[-1]
        if name != current_name or (
            city != current_city
            and (null_is_a_change or None not in (city, current_city))
        ):
            versions[-1][6:] = [loaded_at, False]
            versions.append(
                [
                    customer_id,
                    version_number + 1,
                    name,
                    city,
                    signup_date,
                    loaded_at,
                    None,
                    True,
                ]
            )
    return [tuple(version) for version in versions]


@pytest.mark.parametrize("null_is_a_change", [False, True])
def test_customer_history_tracks_changes_within_and_across_hours(
    spark, null_is_a_change
):
    rng = Random(1)
    raw_rows = [
        (
            str(customer_id),
            rng.choice("AAAAAB"),
            rng.choice(["Oslo", "Oslo", "Rome", None]),
            None,
            at_hour(n / 24),
        )
        for customer_id in range(60)
        for n in rng.sample(range(150), 25)
    ]
    history_df = customer_history(
        create_raw_df(spark, CUSTOMERS, raw_rows), null_is_a_change
    )
    assert collect_sorted_rows(history_df) == build_reference_history(
        raw_rows, null_is_a_change
    )


def test_effective_range_includes_start_and_excludes_end(spark):
    rows = [(1, at_hour(1), at_hour(2)), (2, at_hour(2), None)]
    versions_df = create_df(
        spark,
        rows,
        version="int",
        effective_start="timestamp_ntz",
        effective_end="timestamp_ntz",
    )
    result_df = get_versions_as_of(
        versions_df, [at_hour(0), at_hour(1), at_hour(2), at_hour(2), at_hour(9)]
    )
    assert collect_sorted_rows(result_df, "as_of", "version") == [
        (at_hour(1), 1),
        (at_hour(2), 2),
        (at_hour(9), 2),
    ]


def test_as_of_join_matches_latest_change_on_or_before_fact_date(spark):
    rng = Random(2)
    keys = ["a", "a", "b", "c", None]
    days = [None, *(date(2024, 3, day) for day in range(7, 15))]
    facts = [
        (fact_id, rng.choice([*keys, "d"]), rng.choice(days)) for fact_id in range(200)
    ]
    changes = [
        (rng.choice(keys), at_hour(12 * rng.randrange(10)), rng.randrange(9))
        for _ in range(30)
    ]

    def get_price_as_of(key, day):
        candidates = [
            (ts, price)
            for change_key, ts, price in changes
            if key and day and change_key == key and ts.date() <= day
        ]
        return max(candidates)[1] if candidates else None

    joined_df = join_as_of_day(
        create_df(spark, facts, number="int", key="string", day="date"),
        create_df(spark, changes, key="string", time="timestamp_ntz", price="int"),
        "key",
        "day",
        "time",
    )
    assert collect_sorted_rows(joined_df) == [
        (fact_id, key, day, get_price_as_of(key, day)) for fact_id, key, day in facts
    ]


def test_sessions_split_only_when_inactivity_exceeds_gap(spark):
    rng, gap = Random(3), timedelta(minutes=30)
    intervals = [
        timedelta(0),
        timedelta(minutes=7),
        gap,
        gap,
        gap + timedelta(microseconds=1),
        timedelta(hours=5),
    ]
    events, expected_sessions = [], []
    for key in "ab":
        event_time, session_number = BASE_TIME, 0
        for _ in range(300):
            interval = rng.choice(intervals)
            event_time += interval
            events.append((key, event_time))
            if session_number == 0 or interval > gap:
                session_number += 1
                expected_sessions.append(
                    (key, session_number, event_time, event_time, 1)
                )
            else:
                expected_sessions[-1] = (
                    *expected_sessions[-1][:3],
                    event_time,
                    expected_sessions[-1][4] + 1,
                )

    events_df = create_df(spark, events, key="string", time="timestamp_ntz")
    assert (
        collect_sorted_rows(
            sessionize(events_df, "key", "time", gap, {"events": F.lit(True)})
        )
        == expected_sessions
    )

"""Slowly changing dimension (SCD Type 2) histories and point-in-time lookups.

To avoid skew, no window covers all rows of a key. Rows are partitioned by key and hour; state is carried across hours
by a second window over one summary row per hour, whose size is bounded by the time range.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.times import moment, time_bucket
from tillhouse.operators.joins import skew_join, union_all

START = "effective_start"
END = "effective_end"
CURRENT = "is_current"

_HOUR = timedelta(hours=1)


def filter_version_changes(
    df: DataFrame, key: str, required_col: str, optional_col: str | None = None
) -> DataFrame:
    """Keep the rows that start a new version. Expects at most one row per key and ``effective_start``.

    A row starts a version if it differs from the current one in ``required_col`` (never null) or ``optional_col``
    (null on either side is not a change). A run of equal required values that begins with a null optional value is
    therefore a single version; in any other run, each non-null optional value is compared with the previous one.
    """
    within_hour, across_hours = _build_hourly_windows(key)
    optional_col = optional_col or required_col
    has_optional = F.col(optional_col).isNotNull()
    # Within each hour, find whether a row starts a run (``_breaks``), the last optional value (``_previous``), and
    # whether its run compares optional values (``_compares``). Unresolved values are filled from earlier hours below.
    flagged = (
        df.withColumn("_hour", time_bucket(START, _HOUR))
        .withColumn(
            "_breaks", F.col(required_col) != F.lag(required_col).over(within_hour)
        )
        .withColumn(
            "_previous",
            F.last(optional_col, ignorenulls=True).over(_preceding_frame(within_hour)),
        )
        .withColumn(
            "_compares",
            F.last(F.when(F.col("_breaks"), has_optional), ignorenulls=True).over(
                within_hour
            ),
        )
    )

    hourly = flagged.groupBy(key, "_hour").agg(
        F.min_by(required_col, START).alias("first_required"),
        F.min_by(has_optional, START).alias("first_has_optional"),
        F.max_by(required_col, START).alias("last_required"),
        F.max_by(optional_col, F.when(has_optional, F.col(START))).alias(
            "last_optional"
        ),
        F.max_by("_compares", START).alias("last_compares"),
    )
    hourly = hourly.withColumn(
        "breaks",
        ~F.col("first_required").eqNullSafe(F.lag("last_required").over(across_hours)),
    )
    initial_compare_flag = F.when(F.col("breaks"), F.col("first_has_optional"))
    prior_compare_flag = F.last(
        F.coalesce("last_compares", initial_compare_flag), ignorenulls=True
    ).over(_preceding_frame(across_hours))
    hour_start_state = hourly.select(
        key,
        "_hour",
        F.col("breaks").alias("_hour_breaks"),
        F.last("last_optional", ignorenulls=True)
        .over(_preceding_frame(across_hours))
        .alias("_hour_previous"),
        F.coalesce(initial_compare_flag, prior_compare_flag).alias("_hour_compares"),
    )

    optional_changed = F.col(optional_col) != F.coalesce("_previous", "_hour_previous")
    is_new_version = F.coalesce("_breaks", "_hour_breaks") | (
        F.coalesce("_compares", "_hour_compares") & optional_changed
    )
    return (
        flagged.join(hour_start_state, [key, "_hour"])
        .filter(is_new_version)
        .select(*df.columns)
    )


def with_validity_intervals(versions: DataFrame, key: str) -> DataFrame:
    """Number each key's versions from 1, end each at the next version's start, and flag the current one."""
    within_hour, across_hours = _build_hourly_windows(key)
    numbered = versions.withColumn("_hour", time_bucket(START, _HOUR)).withColumns(
        {
            "_number": F.row_number().over(within_hour),
            "_next": F.lead(START).over(within_hour),
        }
    )
    hourly = numbered.groupBy(key, "_hour").agg(
        F.max("_number").alias("opened"), F.min(START).alias("first_start")
    )
    hour_boundaries = hourly.select(
        key,
        "_hour",
        (F.sum("opened").over(across_hours) - F.col("opened")).alias("_opened_before"),
        F.lead("first_start").over(across_hours).alias("_next_hour"),
    )
    effective_end = F.coalesce("_next", "_next_hour")
    return numbered.join(hour_boundaries, [key, "_hour"]).select(
        *versions.columns,
        (F.col("_opened_before") + F.col("_number")).cast("int").alias("version_no"),
        effective_end.alias(END),
        effective_end.isNull().alias(CURRENT),
    )


def get_versions_as_of(
    versions: DataFrame, timestamps: Sequence[datetime]
) -> DataFrame:
    """Return one row per timestamp (``as_of``) and version valid at that time."""
    exploded = versions.withColumn(
        "as_of", F.explode(F.array(*map(moment, sorted(set(timestamps)))))
    )
    return exploded.filter(f"{START} <= as_of AND ({END} IS NULL OR as_of < {END})")


def join_as_of_day(
    facts: DataFrame, changes: DataFrame, key: str, date_col: str, changed_at_col: str
) -> DataFrame:
    """Join each fact to the values of its key's latest change on or before ``date_col``, or nulls if there is none.

    Timestamp ties resolve to the greatest values. The lookup is computed once per distinct key and date and then
    joined back, so the facts of a hot key are neither sorted together nor compared with each of its changes.
    """
    value_cols = [name for name in changes.columns if name not in (key, changed_at_col)]
    fact_dates = facts.select(key, date_col)
    dated_changes = changes.select(
        key,
        F.to_date(changed_at_col).alias(date_col),
        F.struct(changed_at_col, *value_cols).alias("_change"),
    )
    timeline = union_all([fact_dates, dated_changes]).dropna(subset=[key, date_col])
    daily = timeline.groupBy(key, date_col).agg(F.max("_change").alias("_change"))
    latest = F.last("_change", ignorenulls=True).over(
        Window.partitionBy(key).orderBy(date_col)
    )
    lookup = daily.withColumn("_change", latest).select(
        key, date_col, *(f"_change.{name}" for name in value_cols)
    )
    return skew_join(facts, lookup, [key, date_col], "left").select(
        *facts.columns, *value_cols
    )


def _build_hourly_windows(key: str) -> tuple[WindowSpec, WindowSpec]:
    return Window.partitionBy(key, "_hour").orderBy(START), Window.partitionBy(
        key
    ).orderBy("_hour")


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)

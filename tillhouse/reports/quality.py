"""Data quality reports: duplicates, orphan rows, mismatched ids, late-arriving rows and column profiles."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.feeds import (
    LOADED_AT,
    ORDERS,
    FOREIGN_KEYS,
    USER_ACTIVITY,
    Feed,
    ForeignKey,
)
from tillhouse.functions.text import repair_id
from tillhouse.functions.times import to_microseconds, month_of
from tillhouse.layers.validation import (
    get_latest_rows,
    get_first_valid_rows,
    get_valid_rows,
)
from tillhouse.operators.dedup import find_duplicate_key_rows, get_max_row_per_key
from tillhouse.operators.joins import skew_join, union_all

RawTables = Mapping[Feed, DataFrame]

_EVENT_TIME_COLUMNS = {ORDERS: "order_date", USER_ACTIVITY: "activity_time"}
_DELAY_BUCKETS = {
    "NONE": timedelta(0),
    "UP_TO_AN_HOUR": timedelta(hours=1),
    "UP_TO_A_DAY": timedelta(days=1),
    "UP_TO_A_WEEK": timedelta(weeks=1),
}


def build_daily_summary(raw_tables: RawTables) -> DataFrame:
    """Count raw rows per table and load date, split into null-id, superseded, rejected and accepted rows."""

    def summarize_feed(feed: Feed, df: DataFrame) -> DataFrame:
        load_date = F.to_date(LOADED_AT).alias("load_date")
        raw_counts = df.groupBy(load_date).agg(
            F.count("*").alias("loaded"), F.count(feed.key).alias("with_id")
        )
        latest_counts = (
            get_latest_rows(df, feed)
            .groupBy(load_date)
            .agg(
                F.count("*").alias("chosen"),
                F.count_if(feed.rule.passes).alias("accepted"),
            )
        )
        return union_all([raw_counts, latest_counts]).select(
            _source_table_column(feed), "*"
        )

    counts = union_all(summarize_feed(*table) for table in raw_tables.items()).fillna(0)
    sum_exprs = (
        F.sum(name).alias(name) for name in ("loaded", "with_id", "chosen", "accepted")
    )
    daily_counts = counts.groupBy("source_table", "load_date").agg(*sum_exprs)
    return daily_counts.selectExpr(
        "source_table",
        "load_date",
        "loaded AS rows_loaded",
        "loaded - with_id AS null_id_rows",
        "with_id - chosen AS superseded_rows",
        "chosen - accepted AS rejected_rows",
        "accepted AS accepted_rows",
    )


def summarize_daily_loads(raw_tables: RawTables) -> DataFrame:
    """Count files, rows and distinct ids per feed and landing date. The raw tables must include ``file_path``."""
    return union_all(
        df.groupBy(
            F.lit(feed.name).alias("feed"), F.to_date(LOADED_AT).alias("landed_date")
        ).agg(
            F.count_distinct("file_path").alias("file_count"),
            F.count("*").alias("rows_loaded"),
            F.count_distinct(feed.key).alias("distinct_ids"),
        )
        for feed, df in raw_tables.items()
    )


def find_missing_parents(raw_tables: RawTables) -> DataFrame:
    """Return the foreign key values of valid rows that lack a valid parent, with cause REJECTED or UNKNOWN."""

    def find_orphan_keys(foreign_key: ForeignKey) -> DataFrame:
        children = get_valid_rows(
            raw_tables[foreign_key.child], foreign_key.child
        ).dropna(subset=foreign_key.column)
        referenced_keys = children.groupBy(foreign_key.column).agg(
            F.count("*").alias("child_rows"), F.min(LOADED_AT).alias("first_loaded")
        )
        parents = get_latest_rows(raw_tables[foreign_key.parent], foreign_key.parent)
        parent_validity = parents.select(
            foreign_key.column, foreign_key.parent.rule.passes.alias("is_valid")
        )
        orphan_keys = referenced_keys.join(
            parent_validity, foreign_key.column, "left"
        ).filter("is_valid IS NOT TRUE")
        return orphan_keys.select(
            F.lit(foreign_key.name).alias("relation"),
            F.col(foreign_key.column).alias("missing_id"),
            "child_rows",
            "first_loaded",
            F.expr("if(is_valid IS NULL, 'UNKNOWN', 'REJECTED') AS cause"),
        )

    return union_all(map(find_orphan_keys, FOREIGN_KEYS))


def summarize_parent_delays(raw_tables: RawTables) -> DataFrame:
    """Count accepted rows per foreign key, bucketed by the delay (``wait``) until their parent was accepted."""
    accepted_by_feed = {
        feed: get_first_valid_rows(df, feed) for feed, df in raw_tables.items()
    }
    delay = F.col("parent_loaded") - F.col(LOADED_AT)
    bucket_exprs = (
        F.when(delay <= F.lit(limit), name) for name, limit in _DELAY_BUCKETS.items()
    )
    delay_bucket = F.coalesce(
        *bucket_exprs, F.when(delay.isNull(), "STILL_MISSING"), F.lit("LONGER")
    )

    def assign_delay_buckets(foreign_key: ForeignKey) -> DataFrame:
        children = accepted_by_feed[foreign_key.child].dropna(subset=foreign_key.column)
        parents = accepted_by_feed[foreign_key.parent].select(
            foreign_key.column, F.col(LOADED_AT).alias("parent_loaded")
        )
        joined = skew_join(children, parents, foreign_key.column, "left")
        return joined.select(
            F.lit(foreign_key.name).alias("relation"), delay_bucket.alias("wait")
        )

    counts = (
        union_all(map(assign_delay_buckets, FOREIGN_KEYS))
        .groupBy("relation", "wait")
        .agg(F.count("*").alias("child_rows"))
    )
    return counts.withColumn(
        "row_share", F.expr("child_rows / sum(child_rows) OVER (PARTITION BY relation)")
    )


def count_foreign_key_matches(raw_tables: RawTables) -> DataFrame:
    """For each foreign key, count raw rows that match a raw parent exactly, only after id repair, or not at all."""

    def count_matches(foreign_key: ForeignKey) -> DataFrame:
        # Union children and parents to avoid two joins: aggregate once by raw id, then by repaired id.
        children = raw_tables[foreign_key.child].selectExpr(
            f"{foreign_key.column} AS id", "1 AS children", "false AS is_parent"
        )
        parents = raw_tables[foreign_key.parent].selectExpr(
            f"{foreign_key.column} AS id", "0 AS children", "true AS is_parent"
        )
        raw_id_counts = (
            children.unionByName(parents.dropna())
            .groupBy("id")
            .agg(
                F.sum("children").alias("children"),
                F.bool_or("is_parent").alias("is_parent"),
            )
        )
        repaired_id_counts = raw_id_counts.groupBy(
            repair_id("id").alias("repaired_id")
        ).agg(
            F.sum("children").alias("children"),
            F.expr("sum(if(is_parent, children, 0)) AS verbatim"),
            F.bool_or("is_parent").alias("is_known"),
        )
        metrics = {
            "child_rows": "children",
            "null_rows": "if(repaired_id IS NULL, children, 0)",
            "verbatim_rows": "verbatim",
            "repaired_rows": "if(is_known, children - verbatim, 0)",
            "unmatched_rows": "if(is_known OR repaired_id IS NULL, 0, children)",
        }
        sum_exprs = (
            F.expr(f"coalesce(sum({expr}), 0)").alias(name)
            for name, expr in metrics.items()
        )
        return repaired_id_counts.agg(
            F.lit(foreign_key.name).alias("relation"), *sum_exprs
        )

    return union_all(map(count_matches, FOREIGN_KEYS))


def summarize_duplicate_keys(raw_tables: RawTables) -> DataFrame:
    """Summarize duplicate keys, flagging conflicts in the latest load and valid rows superseded by invalid ones."""

    def summarize_feed(feed: Feed, df: DataFrame) -> DataFrame:
        versions = (
            find_duplicate_key_rows(df, feed.key)
            .groupBy(*feed.columns)
            .agg(
                F.count("*").alias("copies"),
                F.min(LOADED_AT).alias("first"),
                F.max(LOADED_AT).alias("last"),
            )
        )
        state = F.struct(*feed.attributes, feed.rule.passes.alias("passes")).alias(
            "state"
        )
        key_stats = versions.groupBy(F.col(feed.key).alias("business_key")).agg(
            F.sum("copies").alias("raw_rows"),
            F.count("*").alias("distinct_states"),
            F.min("first").alias("first_loaded"),
            F.max(F.struct("last", state)).alias("winner"),
            F.min(F.struct(-to_microseconds("last"), state)).alias("weakest_rival"),
            F.bool_or(feed.rule.passes).alias("ever_passes"),
        )
        return key_stats.filter("raw_rows > 1").select(
            _source_table_column(feed),
            "business_key",
            "raw_rows",
            "distinct_states",
            "first_loaded",
            F.expr("winner.last AS last_loaded"),
            F.expr("winner.state <> weakest_rival.state AS tie_conflict"),
            F.expr("ever_passes AND NOT winner.state.passes AS valid_hidden"),
        )

    return union_all(summarize_feed(*table) for table in raw_tables.items())


def find_ignored_corrections(raw_tables: RawTables) -> DataFrame:
    """Return the keys whose values in an incrementally loaded, insert-only table differ from their latest raw row."""

    def find_stale_keys(feed: Feed, df: DataFrame) -> DataFrame:
        versions = get_max_row_per_key(
            find_duplicate_key_rows(df, feed.key), [feed.key, LOADED_AT], []
        )
        row_struct = F.struct(
            LOADED_AT, *feed.attributes, feed.rule.passes.alias("passes")
        )
        accepted_and_latest = versions.groupBy(feed.key).agg(
            F.min(F.when(feed.rule.passes, row_struct)).alias("accepted"),
            F.max(row_struct).alias("latest"),
        )
        changed_columns = (
            F.expr(f"if(accepted.{name} <=> latest.{name}, NULL, '{name}')")
            for name in feed.attributes
        )
        diffs = accepted_and_latest.filter("accepted IS NOT NULL").select(
            _source_table_column(feed),
            F.col(feed.key).alias("business_key"),
            F.col(f"accepted.{LOADED_AT}").alias("accepted_at"),
            F.col(f"latest.{LOADED_AT}").alias("last_loaded"),
            F.concat_ws(",", *changed_columns).alias("changed_columns"),
            F.col("latest.passes").alias("still_valid"),
        )
        return diffs.filter("changed_columns <> ''")

    return union_all(find_stale_keys(*table) for table in raw_tables.items())


def profile_columns(raw_tables: RawTables) -> DataFrame:
    """Compute each column's null count, exact distinct count, top value frequency and max string length in one scan."""

    def unpivot_columns(feed: Feed, df: DataFrame) -> DataFrame:
        values = df.select(
            F.posexplode(F.array(*(F.col(name).cast("string") for name in df.columns)))
        )
        return values.select(
            _source_table_column(feed), "pos", F.col("col").alias("value")
        )

    value_counts = (
        union_all(unpivot_columns(*table) for table in raw_tables.items())
        .groupBy("source_table", "pos", "value")
        .count()
    )
    profiles = value_counts.groupBy("source_table", "pos").agg(
        F.sum("count").alias("row_count"),
        F.expr("sum(count) FILTER (WHERE value IS NULL) AS null_count"),
        F.count("value").alias("distinct_count"),
        F.expr("max(count) FILTER (WHERE value IS NOT NULL) AS top_value_rows"),
        F.max(F.length("value")).alias("longest"),
    )
    values_sql = ", ".join(
        f"('{feed.raw_table}', {pos}, '{name}', {dtype == 'string'})"
        for feed, df in raw_tables.items()
        for pos, (name, dtype) in enumerate(df.dtypes)
    )
    column_metadata = profiles.sparkSession.sql(
        f"VALUES {values_sql} AS declared(source_table, pos, column_name, is_text)"
    )
    count_columns = ["row_count", "null_count", "distinct_count", "top_value_rows"]
    all_profiles = column_metadata.join(
        profiles, ["source_table", "pos"], "left"
    ).fillna(0, count_columns)
    return all_profiles.selectExpr(
        "source_table",
        "column_name",
        *count_columns,
        "if(is_text, longest, NULL) AS max_length",
    )


def compute_ingestion_lag(raw_tables: RawTables) -> DataFrame:
    """Summarize the lag in days from event time to load time for orders and user activity, per load month.

    Percentiles are exact. They are computed from a histogram with one row per delay, without sorting the input rows.
    """
    delays = union_all(
        raw_tables[feed]
        .dropna(subset=event_time_column)
        .select(
            _source_table_column(feed),
            month_of(LOADED_AT).alias("load_month"),
            F.date_diff(F.to_date(LOADED_AT), F.to_date(event_time_column)).alias(
                "delay"
            ),
        )
        for feed, event_time_column in _EVENT_TIME_COLUMNS.items()
    )
    month_window = Window.partitionBy("source_table", "load_month")
    histogram = (
        delays.groupBy("source_table", "load_month", "delay")
        .count()
        .withColumns(
            {
                "up_to": F.sum("count").over(month_window.orderBy("delay")),
                "in_month": F.sum("count").over(month_window),
            }
        )
    )
    return histogram.groupBy("source_table", "load_month").agg(
        F.sum("count").alias("row_count"),
        F.expr("sum(if(delay < 0, count, 0)) AS early_rows"),
        F.expr("sum(if(delay > 1, count, 0)) AS late_rows"),
        F.expr("min(delay) FILTER (WHERE 100 * up_to >= 50 * in_month) AS median_days"),
        F.expr("min(delay) FILTER (WHERE 100 * up_to >= 99 * in_month) AS p99_days"),
        F.max("delay").alias("max_days"),
    )


def _source_table_column(feed: Feed) -> Column:
    return F.lit(feed.raw_table).alias("source_table")

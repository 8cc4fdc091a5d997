"""Build the star schema dimensions. Customers are SCD Type 2; products are SCD Type 1."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.feeds import CUSTOMERS, LOADED_AT, PRODUCTS
from tillhouse.functions.times import moment
from tillhouse.layers.validation import get_valid_rows_per_load
from tillhouse.operators.dedup import get_max_row_per_key
from tillhouse.operators.history import (
    CURRENT,
    END,
    START,
    join_as_of_day,
    filter_version_changes,
    with_validity_intervals,
)
from tillhouse.operators.joins import (
    join_batch_to_table,
    filter_referenced_rows,
    skew_join,
    union_all,
)
from tillhouse.operators.merge import get_rows_to_upsert, with_surrogate_keys
from tillhouse.sources.scratch import materialize


def open_versions(customers: DataFrame, run_time: datetime) -> DataFrame:
    """Create a current version starting at ``run_time`` for each validated customer, without a surrogate key."""
    validity_columns = {
        START: moment(run_time),
        END: F.lit(None).cast("timestamp_ntz"),
        CURRENT: F.lit(True),
    }
    return customers.drop(LOADED_AT).withColumns(validity_columns)


def customer_changes(
    dimension: DataFrame,
    customers: DataFrame,
    run_time: datetime,
    null_is_a_change: bool = False,
) -> DataFrame:
    """Return the SCD2 versions to expire and insert at ``run_time`` for a batch with one row per customer.

    Name and city are tracked. Expired versions keep their surrogate keys.
    """
    current = dimension.filter(CURRENT).select(
        "customer_id", F.struct(*dimension.columns).alias("stored")
    )
    joined = join_batch_to_table(
        open_versions(customers, run_time), current, "customer_id", "left"
    )
    inequality_op = "IS DISTINCT FROM" if null_is_a_change else "<>"
    changed = joined.filter(
        f"stored IS NULL OR name {inequality_op} stored.name OR city {inequality_op} stored.city"
    )

    expired_version = (
        F.col("stored").withField(END, F.col(START)).withField(CURRENT, F.lit(False))
    )
    new_version = F.struct(*dimension.columns)
    versions = changed.withColumn("customer_sk", F.lit(None).cast("bigint")).select(
        F.inline(F.array_compact(F.array(expired_version, new_version)))
    )
    return with_surrogate_keys(
        versions, "customer_sk", ["customer_id", START], dimension
    )


def customer_history(
    raw_customers: DataFrame, null_is_a_change: bool = False
) -> DataFrame:
    """Build the full SCD2 history from raw loads: one version per change, effective from its load time."""
    versions = _build_scd2_versions(
        _get_customer_states(raw_customers), null_is_a_change
    )
    return versions.select(
        "customer_id", "version_no", *CUSTOMERS.attributes, START, END, CURRENT
    )


def customer_history_changes(
    dimension: DataFrame, raw_customers: DataFrame, null_is_a_change: bool = False
) -> DataFrame:
    """Return the SCD2 versions to expire and insert for new raw loads, allowing multiple changes per customer.

    Rows loaded at or before the start of a customer's current version can no longer be applied and are skipped.
    """
    states = _get_customer_states(raw_customers)
    current = filter_referenced_rows(
        dimension.filter(CURRENT), raw_customers, "customer_id"
    )
    current_starts = current.select("customer_id", F.col(START).alias("since"))
    newer_states = (
        skew_join(states, current_starts, "customer_id", "left")
        .filter(f"since IS NULL OR since < {START}")
        .drop("since")
    )
    versions = _build_scd2_versions(
        materialize(union_all([newer_states, current.drop(END, CURRENT)])),
        null_is_a_change,
    )
    changed = versions.filter(f"customer_sk IS NULL OR NOT {CURRENT}")
    return with_surrogate_keys(
        changed, "customer_sk", ["customer_id", START], dimension
    )


def with_customer_version(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Join each order to the customer's version, name and city as of the end of the order date."""
    versions = history.select("customer_id", START, "version_no", "name", "city")
    return join_as_of_day(orders, versions, "customer_id", "order_date", START)


def product_changes(dimension: DataFrame, products: DataFrame) -> DataFrame:
    """Return the dimension rows to upsert from valid product rows, using each product's most recently loaded row."""
    latest = get_max_row_per_key(
        products, ["product_id"], [LOADED_AT], F.min(LOADED_AT).alias("first_loaded")
    )
    source = latest.withColumnRenamed(LOADED_AT, "last_loaded")
    return get_rows_to_upsert(
        dimension, source, "product_id", "product_sk", keep=["first_loaded"]
    )


def price_history(raw_products: DataFrame) -> DataFrame:
    """Build the price history that the SCD1 dimension discards: one version per change, effective from its load time."""
    prices = get_valid_rows_per_load(raw_products, PRODUCTS).select(
        "product_id", "price", F.col(LOADED_AT).alias(START)
    )
    versions = with_validity_intervals(
        materialize(filter_version_changes(prices, "product_id", "price")), "product_id"
    )
    return versions.select("product_id", "version_no", "price", START, END, CURRENT)


def build_date_dimension(orders: DataFrame) -> DataFrame:
    """Return one row per day from the first to the last order date."""
    first_day, last_day = orders.agg(
        F.unix_date(F.min("order_date")), F.unix_date(F.max("order_date"))
    ).first()
    epoch_days = (
        orders.sparkSession.range(0)
        if first_day is None
        else orders.sparkSession.range(first_day, last_day + 1)
    )
    return epoch_days.selectExpr("date_from_unix_date(int(id)) AS date").selectExpr(
        "date",
        "year(date) AS year",
        "month(date) AS month",
        "day(date) AS day",
        "quarter(date) AS quarter",
    )


def _get_customer_states(raw_customers: DataFrame) -> DataFrame:
    return get_valid_rows_per_load(raw_customers, CUSTOMERS).withColumnRenamed(
        LOADED_AT, START
    )


def _build_scd2_versions(states: DataFrame, null_is_a_change: bool) -> DataFrame:
    # A struct makes the comparison null-safe: it is never null and treats a null field as a distinct value.
    always_tracked = F.struct("name", "city") if null_is_a_change else F.col("name")
    version_changes = filter_version_changes(
        states.withColumn("tracked", always_tracked), "customer_id", "tracked", "city"
    )
    return with_validity_intervals(
        materialize(version_changes.drop("tracked")), "customer_id"
    )

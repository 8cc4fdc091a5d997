"""Schemas, data quality rules and foreign keys for the five source feeds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

LOADED_AT = "_load_timestamp"


@dataclass(frozen=True)
class ValidationRule:
    """A SQL condition on one column that each row must satisfy. A null result counts as a failure."""

    column: str
    condition: str
    error_type: str

    @property
    def passes(self) -> Column:
        return F.expr(f"({self.column} {self.condition}) IS TRUE")


@dataclass(frozen=True, eq=False)
class Feed:
    """A source feed definition. ``types`` lists its columns in file order; the first is the business key."""

    name: str
    types: dict[str, str]
    rule: ValidationRule

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def attributes(self) -> list[str]:
        return self.columns[1:]

    @property
    def has_id(self) -> Column:
        return F.col(self.key).isNotNull()

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def schema(self) -> str:
        """DDL schema of the feed's raw and validated tables."""
        return ", ".join(
            f"{name} {data_type}"
            for name, data_type in {**self.types, LOADED_AT: "timestamp_ntz"}.items()
        )

    @property
    def relations(self) -> list[ForeignKey]:
        """Foreign keys from this feed to its parent feeds."""
        return [
            foreign_key for foreign_key in FOREIGN_KEYS if foreign_key.child is self
        ]


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key. The child column has the same name as the parent's business key."""

    child: Feed
    parent: Feed

    @property
    def column(self) -> str:
        return self.parent.key

    @property
    def name(self) -> str:
        return f"{self.child.name}.{self.column}"


CUSTOMERS = Feed(
    "customers",
    {
        "customer_id": "string",
        "name": "string",
        "city": "string",
        "signup_date": "date",
    },
    ValidationRule("name", "IS NOT NULL", "NULL_CHECK"),
)
PRODUCTS = Feed(
    "products",
    {
        "product_id": "string",
        "product_name": "string",
        "category": "string",
        "price": "decimal(10,2)",
    },
    ValidationRule("price", "> 0", "VALUE_CHECK"),
)
ORDERS = Feed(
    "orders",
    {
        "order_id": "string",
        "customer_id": "string",
        "order_date": "date",
        "total_amount": "decimal(10,2)",
    },
    ValidationRule("total_amount", ">= 0", "VALUE_CHECK"),
)
ORDER_ITEMS = Feed(
    "order_items",
    {
        "order_item_id": "string",
        "order_id": "string",
        "product_id": "string",
        "quantity": "bigint",
    },
    ValidationRule("quantity", "> 0", "VALUE_CHECK"),
)
USER_ACTIVITY = Feed(
    "user_activity",
    {
        "activity_id": "string",
        "customer_id": "string",
        "activity_type": "string",
        "activity_time": "timestamp_ntz",
    },
    ValidationRule("activity_time", "IS NOT NULL", "NULL_CHECK"),
)

FEEDS = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, USER_ACTIVITY)
STAR_FEEDS = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)

FOREIGN_KEYS = (
    ForeignKey(ORDERS, CUSTOMERS),
    ForeignKey(ORDER_ITEMS, ORDERS),
    ForeignKey(ORDER_ITEMS, PRODUCTS),
    ForeignKey(USER_ACTIVITY, CUSTOMERS),
)

"""A small retail dataset with frequent edge cases: nulls, ties, duplicates, hot keys and boundary timestamps.

All names and malformed records are synthetic test data.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from tests.support import write_export

# The last two IDs sort in opposite order by code point and by UTF-16 code unit.
EDGE_CASE_IDS = [
    None,
    "",
    "7.0",
    "7.00",
    "007",
    "7.5",
    "7 ",
    "T7",
    "t7",
    "～",
    "\U0001f600",
]
NAMES = [
    "Ann",
    "Ann",
    "Ann",
    "ann",
    "",
    None,
    "René",
    "René",
    'Bo, "Jr"',
    "～",
    "\U0001f600",
]
CITIES = ["Oslo", "Oslo", "oslo", " Oslo", "Rome", "", None, None]
CATEGORIES = ["Toys", "toys", "Home", " Home", "", None]
ACTIVITY_TYPES = [
    "browse",
    " Browse",
    "cart_add",
    "CART_ADD ",
    "checkout",
    "Checkout",
    "search",
    "",
    None,
]

# The cutoff between two runs, both New York DST transitions, a leap day and a year boundary.
EDGE_TIMES = [
    "2024-07-01",
    "2023-03-12 02:30",
    "2024-11-03 01:30",
    "2024-02-29 23:59:59.999999",
    "2024-12-31 23:30",
]
EDGE_GAPS = [
    timedelta(hours=hours, microseconds=offset)
    for hours in (0.5, 24, 168)
    for offset in (-1, 0, 1)
]

FILES = [
    (
        "customers/customers_1.csv",
        "2025-01-02 08:00:00.123456",
        "id,name,city,signup\r\n"
        '1, "Lee, ""Al""" , Oslo ,2024-02-29\r\n'
        "\r\n"
        "900,Kim,,2025-01-01 23:59:59\r\n"
        "901,Short\r\n"
        "902,Long,Rome,2025-01-01,surplus\r\n"
        "903,Eve,Rome,2023-02-29\r\n"
        'id,name,city,signup\r\n,"",\tTab,',
    ),
    (
        "customers/again/customers_1.csv",
        "2025-01-03",
        "904,No header,Rome,2025-01-01\n905,Bo,Rome,2025-1-1\n",
    ),
    (
        "products/new products+%20.csv",
        "2025-01-05",
        'h\n900,Kite,Toys,19.995\n901,Mug,Home,"12,50"\n902,Pan,Home,$19.99\n903,Rug,Home,99999999.995\n'
        "904,Mat,Home,-0.005\n905,Cup,Home,1e3\n906,Jar,Home,+7\n",
    ),
    (
        "orders/orders_1.csv",
        "2025-01-20",
        "\n9000,1,2025-01-17,10\n9001,900,17/01/2025,many\n   \n9002,900,2025-01-17 24:00:00,5\n"
        "9003.0,900,2025-01-18 00:00:00,7.5\n9004,900,,\n",
    ),
    (
        "orders/_orders: é.csv",
        "2025-02-01",
        "h\n9005,1,2025-01-30,3\n9005,1,2025-01-30,3",
    ),
    (
        "orders/resent/orders_2.csv",
        "2025-02-02",
        "h\n9005,1,2025-01-30,3\n9005,1,2025-01-30,3",
    ),
    ("orders/orders_3.csv", "2025-02-02", "h\n9006,1,soon,3\n"),
    (
        "order_items/order_items_1.csv",
        "2025-02-10",
        "h\n9000,9000,900,2.5\n9001,9000,1,-2.5\n9002,2,900,two\n9003,2,900,9223372036854775808\n9004,9005,906,1\n",
    ),
    (
        "user_activity/user_activity_1.csv",
        "2025-02-20",
        "h\n9000,1,browse,2025-03-09 02:30:00\n9001,900,search,2025-02-01\n9002,1,browse,2025-02-01T10:00:00\n",
    ),
    ("user_activity/user_activity_empty.csv", "2025-02-20", ""),
    ("user_activity/user_activity_header.csv", "2025-02-20", "a,b,c,d\n"),
    *(
        (path, "2025-02-21", "h\n9999,1,2025-01-01,1\n")
        for path in (
            "orders/orders.csv.tmp",
            "orders/orders.CSV",
            "products/orders.csv",
            "archive/orders/orders.csv",
        )
    ),
]


def generate_edge_case_rows(seed: int = 5) -> dict[str, list[tuple]]:
    """Generate raw edge-case rows, keyed by feed name."""
    rng = Random(seed)
    choice = rng.choice
    base_times = [datetime.fromisoformat(timestamp) for timestamp in EDGE_TIMES]
    base_times += [
        datetime(2023, 1, 1) + timedelta(hours=rng.randrange(17_000)) for _ in range(12)
    ]

    def jitter(timestamp: datetime) -> datetime:
        return timestamp + choice([0, 0, 1, -1]) * choice(EDGE_GAPS)

    def random_id(cardinality: int) -> str | None:
        return rng.choices(
            ["1", choice(EDGE_CASE_IDS), str(rng.randrange(cardinality))],
            weights=[3, 1, 5],
        )[0]

    def random_signup_date() -> str | None:
        return choice(
            [
                None,
                "0001-01-01",
                "2022-12-31",
                "2023-01-01",
                "2023-01-31",
                "2024-06-15",
                "9999-12-31",
            ]
        )

    def random_price() -> object:
        return choice([None, 0, -1, 0.01, 5, 5, 5, 10, 10, 10, 19.99, 250])

    customers = [
        (
            random_id(50),
            choice(NAMES),
            choice(CITIES),
            random_signup_date(),
            jitter(choice(base_times)),
        )
        for _ in range(250)
    ]
    products = [
        (
            random_id(14),
            choice(["red kite", "Blue Kite", "tin mug", None]),
            choice(CATEGORIES),
            random_price(),
            jitter(choice(base_times)),
        )
        for _ in range(120)
    ]
    bundles = [("b1", "b2", "b3"), ("b3", "b4"), ("c1", "c2")]
    products += [
        (product_id, "bundle part", "Toys", 5, "2023-01-01")
        for bundle in bundles
        for product_id in bundle
    ]

    orders, items, activity = [], [], []
    for _ in range(700):
        order_id = random_id(900)
        customer_id = random_id(55)
        loaded_at = jitter(choice(base_times))
        order_date = rng.choices(
            [loaded_at.date(), jitter(loaded_at).date(), None, "1969-12-31"],
            weights=[20, 8, 1, 1],
        )[0]
        amount = choice([None, -1, 0, 5, 10, 10, 10, 15, 19.99, 250, 250, 2500, 5000])
        orders.append((order_id, customer_id, order_date, amount, loaded_at))
        for product_id in (
            choice(bundles)
            if rng.random() < 0.2
            else [random_id(16) for _ in range(rng.randrange(4))]
        ):
            item_id = random_id(2000) if rng.random() < 0.2 else str(len(items))
            items.append(
                (
                    item_id,
                    order_id,
                    product_id,
                    choice([None, 0, *[1] * 12, 2, 2, 3, 40]),
                    jitter(loaded_at),
                )
            )
    for _, customer_id, _, _, loaded_at in orders[:120]:
        for _ in range(choice([1, 3, 30])):
            timestamp = choice(
                [
                    jitter(loaded_at),
                    *[
                        loaded_at.replace(microsecond=0)
                        + timedelta(minutes=rng.randrange(6))
                    ]
                    * 4,
                ]
            )
            timestamp = rng.choices(
                [timestamp, None, "1969-12-31 23:59:59"], weights=[30, 1, 1]
            )[0]
            activity.append(
                (
                    random_id(3000),
                    customer_id,
                    choice(ACTIVITY_TYPES),
                    timestamp,
                    choice([loaded_at, loaded_at, jitter(loaded_at)]),
                )
            )

    rows_by_feed = dict(
        customers=customers,
        products=products,
        orders=orders,
        order_items=items,
        user_activity=activity,
    )
    return {
        name: rows + rng.sample(rows, len(rows) // 10)
        for name, rows in rows_by_feed.items()
    }


def write_edge_case_export(output_dir: Path) -> str:
    return write_export(output_dir, FILES, **generate_edge_case_rows())

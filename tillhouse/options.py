"""Configuration flags for business rules that vary between teams."""

from __future__ import annotations

from dataclasses import dataclass, field, fields


def _flag_field(description: str, default: bool = False, fixed: bool = False) -> bool:
    return field(default=default, metadata={"help": description, "fixed": fixed})


@dataclass(frozen=True)
class Options:
    """Load and reporting options for a warehouse. Every field is also a command-line flag.

    Options marked ``fixed`` affect the stored data, so they cannot change after the warehouse's first load.
    """

    load_compressed: bool = _flag_field(
        "also load feed files that end in .csv.gz or .csv.bz2", fixed=True
    )
    quoted_line_breaks: bool = _flag_field(
        "keep a line break inside double quotes as part of its field", fixed=True
    )
    repair_ids: bool = _flag_field(
        "read ids that were exported as decimals ('7.0') as whole numbers ('7')",
        fixed=True,
    )
    keep_null_ids: bool = _flag_field(
        "accept one item and one activity without an id per run", fixed=True
    )
    track_corrections: bool = _flag_field(
        "let later rows of a known customer or product reach the dimensions", fixed=True
    )
    null_is_a_change: bool = _flag_field(
        "open a customer version when the city changes from or to null", fixed=True
    )
    whole_money: bool = _flag_field(
        "keep amounts in the fact and thresholds in the anomaly log without cents",
        fixed=True,
    )
    append_fact: bool = _flag_field(
        "append a full copy of the fact in every run instead of replacing orders",
        fixed=True,
    )

    reread_idle_feeds: bool = _flag_field(
        "validate a feed's whole raw table in a run that brings it no new rows"
    )
    flag_busy_customers: bool = _flag_field(
        "let every run also log customers with unusually many activities or orders"
    )
    all_anomaly_runs: bool = _flag_field(
        "report the findings of every run instead of the latest run's"
    )
    anomalies_by_business_key: bool = _flag_field(
        "join findings on the customer id, repeating the spend for each"
    )
    count_orders_once: bool = _flag_field(
        "count an order's amount once per customer or product, not once per item"
    )
    fill_missing_spend: bool = _flag_field(
        "give customers without orders the mean spend of the others", default=True
    )
    unsold_rank_first: bool = _flag_field(
        "rank products that never sold ahead of all others in recommendations"
    )

    def conflicts_with(self, other: Options) -> list[str]:
        """Return the names of the fixed options whose values differ from ``other``."""
        fixed_names = (
            option.name for option in fields(self) if option.metadata["fixed"]
        )
        return [
            name for name in fixed_names if getattr(self, name) != getattr(other, name)
        ]

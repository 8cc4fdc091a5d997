"""A shop's warehouse tables, stored with one directory per layer and one subdirectory per table."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.feeds import FEEDS, ORDERS, Feed
from tillhouse.options import Options
from tillhouse.sources.folders import Folder
from tillhouse.sources.run_table import NO_RUN, RunTable
from tillhouse.sources.scratch import new_scratch_path

TASK_CHAIN = "task_chain"

_ANOMALY_LOG = "governance/anomaly_log"


class Warehouse:
    """Provides access to the tables under ``root``.

    Without a ``root``, tables are stored in the cluster's shared scratch directory until the application exits.
    ``prefix`` is prepended to every published name so that one catalog can hold several warehouses.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        options: Options = Options(),
        prefix: str = "",
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/") if root else _create_temp_root(spark)
        self.options = options
        self.prefix = prefix
        self._is_temporary = not root

    @classmethod
    def open(cls, spark: SparkSession, root: str, **overrides: bool) -> Warehouse:
        """Open the warehouse at ``root``, applying ``overrides`` to its initial load's options or the defaults."""
        base_options = cls(spark, root)._recorded_options() or Options()
        return cls(spark, root, replace(base_options, **overrides))

    def record_options(self) -> None:
        """Persist the initial load's options and reject later loads whose options would change how rows are stored."""
        stored_options = self._recorded_options()
        if stored_options is None:
            self._options_table.write(
                0,
                self.spark.sql(
                    "SELECT ? AS options", [json.dumps(asdict(self.options))]
                ),
            )
        elif conflicts := self.options.conflicts_with(stored_options):
            raise ValueError(
                f"{self.root} was first loaded with another choice of {', '.join(conflicts)}"
            )

    def record_input(
        self, job_name: str, input_dfs: Iterable[DataFrame], *settings: object
    ) -> None:
        """Persist a digest of a job's input and reject reruns with different input.

        A job with fixed run numbers would otherwise treat the new input as already processed.
        """
        if self._is_temporary:
            return
        row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20,0)")
        digest = repr(
            [
                *(
                    tuple(df.agg(F.count("*"), F.sum(row_hash)).first())
                    for df in input_dfs
                ),
                *settings,
            ]
        )
        digest_table = self.table(f"governance/inputs/{job_name}", "digest string")
        digest_table.write(0, self.spark.sql("SELECT ? AS digest", [digest]))
        if digest_table.read().first().digest != digest:
            raise ValueError(
                f"{job_name} has already run in {self.root} on other input; give it a new folder"
            )

    def last_delivery(self) -> int:
        """Return the latest run committed to all five raw tables. Even an empty load writes to all of them."""
        return min(self.raw(feed).last_run() for feed in FEEDS)

    def is_loaded(self) -> bool:
        """Return whether any run has been written to the fact table."""
        return self.fact_orders.last_run() != NO_RUN

    def is_kept_by_task_chain(self) -> bool:
        """Return whether the streaming task chain manages the downstream layers, which then use its run numbers."""
        return Folder(self.spark, self.checkpoint_dir(TASK_CHAIN)).exists()

    def compact(self) -> None:
        """Compact the runs of each validated and curated table into a single snapshot."""
        for table in self._merged_tables():
            table.compact()

    def compact_if_due(self) -> None:
        """Like :meth:`compact`, but only for tables that have grown enough to justify compaction."""
        for table in self._merged_tables():
            table.compact_if_due()

    def table(
        self,
        name: str,
        schema: str,
        key: tuple[str, ...] = (),
        sorted_by: tuple[str, ...] = (),
    ) -> RunTable:
        return RunTable(self.spark, f"{self.root}/{name}", schema, key, sorted_by)

    def state(self, name: str, schema: str) -> RunTable:
        """Return a streaming state table that is repeatedly overwritten and retains no history."""
        return replace(self.table(name, schema), keeps_history=False)

    def checkpoint_dir(self, job_name: str) -> str:
        """Return a job's checkpoint path. Offsets are stored with the tables because they are only valid together."""
        return f"{self.root}/checkpoints/{job_name}"

    def raw(self, feed: Feed) -> RunTable:
        return self.table(f"raw/{feed.name}", f"{feed.schema}, file_path string")

    def validated(self, feed: Feed) -> RunTable:
        return self.table(f"validated/{feed.name}", feed.schema, sorted_by=(feed.key,))

    @property
    def dim_customers(self) -> RunTable:
        schema = """customer_sk bigint, customer_id string, name string, city string, signup_date date,
            effective_start timestamp_ntz, effective_end timestamp_ntz, is_current boolean"""
        return self.table("curated/dim_customers", schema, key=("customer_sk",))

    @property
    def dim_products(self) -> RunTable:
        schema = """product_sk bigint, product_id string, product_name string, category string, price decimal(10,2),
            first_loaded timestamp_ntz, last_loaded timestamp_ntz"""
        return self.table("curated/dim_products", schema, key=("product_sk",))

    @property
    def dim_date(self) -> RunTable:
        return self.table(
            "curated/dim_date", "date date, year int, month int, day int, quarter int"
        )

    @property
    def fact_orders(self) -> RunTable:
        """The fact table, partitioned by order month. Keyed by order, so a run replaces all rows of affected orders."""
        schema = """order_id string, order_item_id string, customer_sk bigint, product_sk bigint, customer_id string,
            product_id string, order_date date, quantity bigint, total_amount decimal(10,2)"""
        key = () if self.options.append_fact else ("order_id",)
        return replace(
            self.table("curated/fact_orders", schema, key, sorted_by=("order_date",)),
            month_of="order_date",
        )

    @property
    def quarantine(self) -> RunTable:
        schema = """file_path string, line_no bigint, feed string, bad_column string, bad_value string,
            line_text string, landed_at timestamp_ntz"""
        return self.table("governance/quarantine", schema)

    @property
    def replayed_lines(self) -> RunTable:
        """Quarantined lines that were later repaired and loaded, in their original form."""
        return self.table("governance/replayed_lines", self.quarantine.schema)

    @property
    def withdrawn_loads(self) -> RunTable:
        """Time ranges, one per run, whose loads are treated as never ingested."""
        return self.table(
            "governance/withdrawn_loads",
            "loaded_from timestamp_ntz, loaded_before timestamp_ntz",
        )

    @property
    def load_history(self) -> RunTable:
        schema = """file_path string, feed string, status string, data_lines bigint, rows_loaded bigint,
            rows_rejected bigint, short_lines bigint, long_lines bigint"""
        return self.table("governance/load_history", schema)

    @property
    def validation_history(self) -> RunTable:
        schema = """source_table string, used_fallback boolean, rows_read bigint, rows_chosen bigint,
            rows_valid bigint, rows_inserted bigint, table_rows bigint"""
        return self.table("governance/validation_history", schema)

    @property
    def dq_exception_log(self) -> RunTable:
        schema = """error_id string, source_table string, business_key string, error_type string, error_column string,
            error_message string, error_record variant, loaded_at timestamp_ntz, error_timestamp timestamp_ntz"""
        return self.table("governance/dq_exception_log", schema)

    @property
    def clipped_orders(self) -> RunTable:
        return self.table("governance/clipped_orders", f"{ORDERS.schema}, round_no int")

    def anomaly_log(self, detector: str) -> RunTable:
        """Return a detector's partition of the anomaly log. Detectors number their runs independently."""
        schema = """anomaly_id string, anomaly_type string, business_key string, order_item_id string,
            metric_value decimal(38,2), threshold_value double, anomaly_flag string, anomaly_reason string,
            detected_at timestamp_ntz, baseline_rows bigint"""
        return self.table(f"{_ANOMALY_LOG}/detector={detector}", schema)

    def anomaly_runs(self, detector: str) -> RunTable:
        """Return a detector's run log: the timestamp, fact table run and thresholds by type of each completed run."""
        schema = (
            "detected_at timestamp_ntz, fact_run bigint, thresholds map<string, double>"
        )
        return self.table(f"governance/anomaly_runs/detector={detector}", schema)

    def detectors(self) -> list[str]:
        """List the detectors that have written to the anomaly log."""
        names = Folder(self.spark, f"{self.root}/{_ANOMALY_LOG}").entries()
        return sorted(
            name.removeprefix("detector=")
            for name in names
            if name.startswith("detector=")
        )

    @property
    def _options_table(self) -> RunTable:
        return self.table("governance/options", "options string")

    def _merged_tables(self) -> list[RunTable]:
        return [
            *map(self.validated, FEEDS),
            self.dim_customers,
            self.dim_products,
            self.fact_orders,
        ]

    def _recorded_options(self) -> Options | None:
        if self._options_table.last_run() == NO_RUN:
            return None
        return Options(**json.loads(self._options_table.read().first().options))


def _create_temp_root(spark: SparkSession) -> str:
    root = new_scratch_path(spark, "warehouse")
    folder = Folder(spark, root)
    folder.file_system.mkdirs(folder.path)
    folder.file_system.deleteOnExit(folder.path)
    return root

"""Predefined jobs and reports, each a function of ``(spark, data_dir)``.

``data_dir`` contains an export of the raw layer (``raw_<feed>.parquet``) and an archive of landed files
(``landing_files.parquet``). Plans that do not need the archive also accept a loaded warehouse, in which case they
read from its stored layers.

Jobs that write tables also take ``warehouse_dir``, which defaults to a new directory under
``spark.checkpoint.dir``. Jobs are idempotent: rerunning one with the same directory resumes or repeats it without
duplicating rows. If the input has grown, a job either appends the new rows or, if its runs are fixed, rejects the
input. If the directory contains raw tables, the validation, curation and detection jobs run as stages of that
warehouse and continue from its current state.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.plans import (
    anomalies,
    curated,
    dashboard,
    estimates,
    ingest,
    models,
    operations,
    quality,
    streams,
    views,
)


def get_all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all plans keyed by name, in pipeline order."""
    return {
        name: plan
        for module in (
            ingest,
            quality,
            curated,
            anomalies,
            views,
            dashboard,
            streams,
            operations,
            estimates,
            models,
        )
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }

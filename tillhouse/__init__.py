"""Layered retail analytics on Spark: from landed CSV feeds to a star schema, marts and models."""

from tillhouse.options import Options
from tillhouse.session import build_session
from tillhouse.warehouse import Warehouse

__all__ = ["Options", "Warehouse", "build_session"]

"""Shared defaults and helpers for jobs."""

import uuid
from datetime import datetime

from pyspark.sql import SparkSession

from starmart.session import new_scratch_path
from starmart.sources.warehouse import Warehouse

# Load timestamp used when a job is given no run time. Fixed so that results are reproducible.
DEFAULT_RUN_AT = datetime(2025, 2, 1)


def open_target_warehouse(spark: SparkSession, target: str | None) -> Warehouse:
    """Open the warehouse at ``target``, or a new empty one in the shared scratch directory."""
    return Warehouse(spark, target or new_scratch_path(spark, "warehouse"))


def generate_catalog_prefix() -> str:
    """Generate a unique prefix for a warehouse's catalog database names."""
    return f"starmart_{uuid.uuid4().hex[:8]}_"

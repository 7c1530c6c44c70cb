"""PySpark jobs for a retail star-schema warehouse: loads, history tracking, quality checks, reports and models."""

from starmart.run import Run
from starmart.session import build_session
from starmart.sources.tables import Tables
from starmart.sources.warehouse import Step, Warehouse, open_tables

__all__ = ["Run", "Step", "Tables", "Warehouse", "build_session", "open_tables"]

"""Forecourt loads raw car sales into a star schema on Spark and keeps it up to date."""

from forecourt.operators.merge import AmbiguousMergeError
from forecourt.plans.mart import catch_up, load_landed_files, load_mart
from forecourt.plans.options import LoadOptions
from forecourt.schema import SchemaMismatchError
from forecourt.sources.warehouse import Warehouse

__all__ = [
    "AmbiguousMergeError",
    "LoadOptions",
    "SchemaMismatchError",
    "Warehouse",
    "catch_up",
    "load_landed_files",
    "load_mart",
]

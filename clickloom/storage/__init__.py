"""Storage layer: Parquet tables with atomic commits, and shared scratch space."""

from clickloom.storage.files import Journal
from clickloom.storage.scratch import materialize, scratch_folder
from clickloom.storage.shipping import ship_package
from clickloom.storage.tables import Layout, Notes, Table
from clickloom.storage.warehouse import Warehouse

__all__ = [
    "Journal",
    "Layout",
    "Notes",
    "Table",
    "Warehouse",
    "materialize",
    "scratch_folder",
    "ship_package",
]

"""Spark-based area, quantity and sales reporting for a building information (BIM) database."""

from floorwise.errors import FloorwiseError
from floorwise.sinks.editions import current_output
from floorwise.sources.jdbc import JdbcWarehouse
from floorwise.sources.warehouse import ParquetWarehouse, Warehouse

__all__ = [
    "FloorwiseError",
    "JdbcWarehouse",
    "ParquetWarehouse",
    "Warehouse",
    "current_output",
]

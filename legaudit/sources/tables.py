"""Reading the fleet extracts with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from legaudit import schema


def table_path(location: str, name: str) -> str:
    """Where table ``name`` lies under ``location`` (one Parquet dataset per table)."""
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one extract with its declared schema; no inference, no value altered."""
    return spark.read.schema(schema.TABLES[name]).parquet(table_path(location, name))


@dataclass(frozen=True)
class FleetTables:
    """The seven extracts a run reads, as lazy DataFrames."""

    legs: DataFrame
    leg_changes: DataFrame
    freight_orders: DataFrame
    tractors: DataFrame
    drivers: DataFrame
    cities: DataFrame
    lanes: DataFrame

    def replace(self, **frames: DataFrame) -> "FleetTables":
        """The same tables with some replaced, e.g. legs after merging changes."""
        values = {name: getattr(self, name) for name in schema.TABLES}
        values.update(frames)
        return FleetTables(**values)

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(name, getattr(self, name)) for name in schema.TABLES]


def load_tables(spark: SparkSession, location: str) -> FleetTables:
    """All seven extracts under ``location``; nothing is read until an action runs."""
    return FleetTables(**{name: read_table(spark, location, name) for name in schema.TABLES})

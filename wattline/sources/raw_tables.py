"""Read raw and landed tables by logical name.

A table lives at ``<tables_dir>/<name>.parquet`` (a file or a folder of part
files).  Parquet keeps its own schema, so projections and filters applied later
are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ENERGY_RAW_TABLES = (
    "actual_consumption",
    "actual_energy_generation",
    "forecasted_energy_generation_day_ahead",
    "market_prices_whole_sale",
)
WEATHER_RAW_TABLES = ("historical_weather", "forecasted_weather")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` by its logical name."""
    return spark.read.parquet(table_path(tables_dir, name))

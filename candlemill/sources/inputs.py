"""Read the input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from candlemill.schemas import INPUT_SCHEMAS


def read_input(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read the Parquet file or folder at ``path`` using the schema of the input table ``name``."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table stored at ``<data_dir>/<name>.parquet``."""
    return read_input(spark, name, f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``data_dir`` in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_stored_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the instrument and price tables from ``data_dir``."""
    return read_tables(spark, data_dir, "stocks", "stock_prices")

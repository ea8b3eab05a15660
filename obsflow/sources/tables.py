"""Reading the stored tables and raw deliveries with their declared schemas.

A table is a Parquet dataset named ``<location>/<name>.parquet``.  Its
columns and types must equal the declared schema; a mismatch fails the read
rather than being coerced, so a drifted table never enters a load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.schemas import STORED_TABLES, TABLES


class SchemaMismatch(ValueError):
    """A stored table's columns or types differ from the declared schema."""


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Return ``df`` projected to the declared column order, or raise."""
    want = TABLES[name]
    got = {f.name: f.dataType for f in df.schema.fields}
    expected = {f.name: f.dataType for f in want.fields}
    if got != expected:
        missing = sorted(set(expected) - set(got))
        extra = sorted(set(got) - set(expected))
        wrong = sorted(k for k in set(got) & set(expected) if got[k] != expected[k])
        raise SchemaMismatch(
            f"table {name}: missing {missing}, unexpected {extra}, wrong type {wrong}")
    return df.select(*want.fieldNames())


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one table and verify its schema against the declaration.

    The file schema is read from the Parquet footer (no inference from data),
    then checked; only the declared columns are projected, so Catalyst prunes
    the scan to what a query uses.
    """
    return check_schema(spark.read.parquet(table_path(location, name)), name)


@dataclass(frozen=True)
class Store:
    """The catalogue, site and observation tables of one store location."""

    unit: DataFrame
    obs_type: DataFrame
    obs_method: DataFrame
    type_method: DataFrame
    obs_system: DataFrame
    obs_sample: DataFrame
    site: DataFrame
    observation: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def read_store(spark: SparkSession, location: str) -> Store:
    return Store(**{n: read_table(spark, location, n) for n in STORED_TABLES})


def scan_tables(spark: SparkSession, location: str) -> DataFrame:
    """One row per stored table with its row count (repeated rows included).

    Each table is read with its declared schema, so a drifted table fails the
    job.  Counts come from one aggregate per table, unioned into one result.
    """
    parts = [
        read_table(spark, location, n).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(n).alias("table_name"), "row_count")
        for n in STORED_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

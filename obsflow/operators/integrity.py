"""Constraint checks of the stored tables: required columns, keys, references.

Parquet tables enforce no constraints, so these checks report what a
relational store would have refused.  Each check is a set of aggregates or
anti-joins; the results are unioned so one job covers every table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsflow.functions.timefmt import utc_text
from obsflow.operators.sequence import parts
from obsflow.schemas import STORED_TABLES, TABLES, UNIQUE_KEYS
from obsflow.sources.tables import Store


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def key_text(df: DataFrame, cols: list[str]) -> F.Column:
    """Key values joined with ``|``: times in UTC microseconds, text as is."""
    types = {f.name: f.dataType for f in df.schema.fields}
    parts = []
    for c in cols:
        if isinstance(types[c], T.TimestampType):
            parts.append(utc_text(F.col(c)))
        else:
            parts.append(F.col(c).cast("string"))
    return F.concat_ws("|", *[F.coalesce(p, F.lit("")) for p in parts])


def check_required_columns(store: Store) -> DataFrame:
    """``(table_name, column_name, n)`` for every column holding nulls.

    One aggregate per table counts the nulls of all its columns at once;
    the counts are then unpivoted and zero counts dropped.
    """
    parts = []
    for name in STORED_TABLES:
        df = store.table(name)
        cols = TABLES[name].fieldNames()
        counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
        long = counts.unpivot([], cols, "column_name", "n")
        parts.append(long.select(F.lit(name).alias("table_name"), "column_name", "n"))
    return _union(parts).filter(F.col("n") > 0)


def check_unique_keys(store: Store) -> DataFrame:
    """``(table_name, key_columns, key_text, n)`` per key value held twice.

    Exact duplicate rows count as repeats.  Grouping on the key shuffles each
    table once per key.  Observations are dealt out by key first: nearly all
    keys are unique, so counts would not combine before the shuffle.
    """
    found = []
    for name, cols in UNIQUE_KEYS:
        df = store.table(name)
        if name == "observation":
            df = df.select(*cols).repartition(parts(df), *cols)
        rep = (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1))
        found.append(rep.select(F.lit(name).alias("table_name"),
                                F.lit(",".join(cols)).alias("key_columns"),
                                key_text(rep, cols).alias("key_text"), "n"))
    return _union(found)


def _orphans(child: DataFrame, table: str, fk: str, cols: list[str],
             parent: DataFrame, parent_cols: list[str]) -> DataFrame:
    keys = parent.select(*[F.col(p).alias(c) for p, c in zip(parent_cols, cols)]).distinct()
    # Counted first, so the join sees each key once however many rows have it.
    counted = child.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    grouped = counted.join(keys, cols, "left_anti")
    return grouped.select(F.lit(table).alias("table_name"), F.lit(fk).alias("fk"),
                          key_text(grouped, cols).alias("key_text"), "n")


def check_foreign_keys(store: Store) -> DataFrame:
    """``(table_name, fk, key_text, n)`` per reference value without a parent.

    References are counted per key before they are matched with parents.
    Null references are reported as missing too.
    """
    samples = (store.obs_sample.join(store.obs_system.select("system_pk", "system_id"),
                                     "system_pk").select("system_id", "sample_id"))
    obs = store.observation
    parts = [
        _orphans(store.obs_type, "obs_type", "obs_type.unit_pk->unit", ["unit_pk"],
                 store.unit, ["unit_pk"]),
        _orphans(store.type_method, "type_method", "type_method.type_pk->obs_type",
                 ["type_pk"], store.obs_type, ["type_pk"]),
        _orphans(store.type_method, "type_method", "type_method.method_pk->obs_method",
                 ["method_pk"], store.obs_method, ["method_pk"]),
        _orphans(store.obs_sample, "obs_sample", "obs_sample.system_pk->obs_system",
                 ["system_pk"], store.obs_system, ["system_pk"]),
        _orphans(obs, "observation", "observation.site_id->site", ["site_id"],
                 store.site, ["site_id"]),
        _orphans(obs, "observation", "observation.type_id->obs_type", ["type_id"],
                 store.obs_type, ["type_id"]),
        _orphans(obs, "observation", "observation.method_id->obs_method", ["method_id"],
                 store.obs_method, ["method_id"]),
        _orphans(obs, "observation", "observation.(system_id,sample_id)->obs_sample",
                 ["system_id", "sample_id"], samples, ["system_id", "sample_id"]),
    ]
    return _union(parts)


def store_integrity_report(store: Store) -> DataFrame:
    """Every broken constraint: ``(table_name, rule, key_text, n)``."""
    nn = check_required_columns(store).select(
        "table_name", F.concat(F.lit("not_null:"), "column_name").alias("rule"),
        F.lit("").alias("key_text"), "n")
    uq = check_unique_keys(store).select(
        "table_name", F.concat(F.lit("unique:"), "key_columns").alias("rule"), "key_text", "n")
    fk = check_foreign_keys(store).select(
        "table_name", F.concat(F.lit("fk:"), "fk").alias("rule"), "key_text", "n")
    return nn.unionByName(uq).unionByName(fk)


# DuckDB SQL stating what the checks above return, built from the declared
# schemas and keys; the tests compare each check with its statement.
def _sql_key_text(cols: list[str], table: str) -> str:
    parts = []
    for c in cols:
        if c == "time":
            parts.append(f"strftime(timezone('UTC', {c}), '%Y-%m-%dT%H:%M:%S.%fZ')")
        else:
            parts.append(f"coalesce(CAST({c} AS VARCHAR), '')")
    return " || '|' || ".join(parts)


CHECK_REQUIRED_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM (SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS n FROM {t}) WHERE n > 0"
    for t in STORED_TABLES for c in TABLES[t].fieldNames())

CHECK_UNIQUE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{','.join(cols)}' AS key_columns, "
    f"{_sql_key_text(cols, t)} AS key_text, count(*) AS n "
    f"FROM {t} GROUP BY {', '.join(cols)} HAVING count(*) > 1"
    for t, cols in UNIQUE_KEYS)

_FOREIGN_KEYS = [
    ("obs_type", "obs_type.unit_pk->unit", ["unit_pk"], "SELECT unit_pk FROM unit"),
    ("type_method", "type_method.type_pk->obs_type", ["type_pk"], "SELECT type_pk FROM obs_type"),
    ("type_method", "type_method.method_pk->obs_method", ["method_pk"],
     "SELECT method_pk FROM obs_method"),
    ("obs_sample", "obs_sample.system_pk->obs_system", ["system_pk"],
     "SELECT system_pk FROM obs_system"),
    ("observation", "observation.site_id->site", ["site_id"], "SELECT site_id FROM site"),
    ("observation", "observation.type_id->obs_type", ["type_id"], "SELECT type_id FROM obs_type"),
    ("observation", "observation.method_id->obs_method", ["method_id"],
     "SELECT method_id FROM obs_method"),
    ("observation", "observation.(system_id,sample_id)->obs_sample", ["system_id", "sample_id"],
     "SELECT y.system_id, s.sample_id FROM obs_sample s JOIN obs_system y "
     "ON s.system_pk = y.system_pk"),
]

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{fk}' AS fk, {_sql_key_text(cols, t)} AS key_text, "
    f"count(*) AS n FROM {t} c WHERE NOT EXISTS (SELECT 1 FROM ({parent}) p WHERE "
    + " AND ".join(f"p.{k} = c.{k}" for k in cols)
    + f") GROUP BY {', '.join(cols)}"
    for t, fk, cols, parent in _FOREIGN_KEYS)

SCAN_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in STORED_TABLES)

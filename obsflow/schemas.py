"""Declared schemas of the stored tables, the raw deliveries and derived rows.

Every stored column is required (never null).  Times are instants
(``TIMESTAMP``); identifiers are case-sensitive text.  A series is
``(site_id, type_id, method_id, system_id, sample_id)`` and an observation
key is a series plus its time.
"""

from __future__ import annotations

from pyspark.sql import types as T

SERIES = ["site_id", "type_id", "method_id", "system_id", "sample_id"]
OBS_KEY = SERIES + ["time"]
OBS_COLUMNS = SERIES + ["time", "value", "error"]
SITE_COLUMNS = [
    "site_pk", "site_id", "name", "longitude", "latitude", "location", "height",
    "ground_relationship",
]


def _s(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


STR, LONG, DBL, TS, BIN, INT = (
    T.StringType(), T.LongType(), T.DoubleType(), T.TimestampType(), T.BinaryType(),
    T.IntegerType(),
)

TABLES: dict[str, T.StructType] = {
    "unit": _s(("unit_pk", LONG), ("symbol", STR), ("name", STR)),
    "obs_type": _s(("type_pk", LONG), ("type_id", STR), ("name", STR),
                   ("description", STR), ("unit_pk", LONG)),
    "obs_method": _s(("method_pk", LONG), ("method_id", STR), ("name", STR),
                     ("description", STR), ("reference", STR)),
    "type_method": _s(("type_pk", LONG), ("method_pk", LONG)),
    "obs_system": _s(("system_pk", LONG), ("system_id", STR), ("description", STR)),
    "obs_sample": _s(("sample_pk", LONG), ("system_pk", LONG), ("sample_id", STR)),
    "site": _s(("site_pk", LONG), ("site_id", STR), ("name", STR), ("longitude", DBL),
               ("latitude", DBL), ("location", BIN), ("height", DBL),
               ("ground_relationship", DBL)),
    "observation": _s(("site_id", STR), ("type_id", STR), ("method_id", STR),
                      ("system_id", STR), ("sample_id", STR), ("time", TS),
                      ("value", DBL), ("error", DBL)),
    "delivery_files": _s(("path", STR), ("batch", STR), ("modified", TS), ("length", LONG),
                         ("content", STR)),
    "spool_archives": _s(("archive_key", STR), ("bucket", STR), ("modified", TS),
                         ("length", LONG), ("content", BIN)),
    "queue_messages": _s(("message_id", STR), ("received_at", TS), ("receive_count", INT),
                         ("body", STR)),
}

# Later deliveries come in tables of the same shape.
TABLES |= {"landing_files": TABLES["delivery_files"], "inbox_archives": TABLES["spool_archives"],
           "inbox_messages": TABLES["queue_messages"]}

CATALOGUE_TABLES = ["unit", "obs_type", "obs_method", "type_method", "obs_system", "obs_sample"]
STORED_TABLES = CATALOGUE_TABLES + ["site", "observation"]

# Primary and unique keys of the stored tables, in the order they are checked.
UNIQUE_KEYS: list[tuple[str, list[str]]] = [
    ("unit", ["unit_pk"]), ("unit", ["symbol"]),
    ("obs_type", ["type_pk"]), ("obs_type", ["type_id"]),
    ("obs_method", ["method_pk"]), ("obs_method", ["method_id"]),
    ("type_method", ["type_pk", "method_pk"]),
    ("obs_system", ["system_pk"]),
    ("obs_sample", ["sample_pk"]), ("obs_sample", ["system_pk", "sample_id"]),
    ("site", ["site_pk"]), ("site", ["site_id"]),
    ("observation", OBS_KEY),
]

"""Tables as CSV files that PostgreSQL's COPY reads into an integer-keyed schema.

``COPY observation (sitePK, ...) FROM PROGRAM 'cat .../observation/*.csv' WITH (FORMAT csv)``
loads one table; the catalogue comes first, then sites, then observations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.sources.tables import Store

# Columns of each table in the target schema, by those of the stored tables.
TABLES = {
    "unit": ("unit", {"unit_pk": "unitPK", "symbol": "symbol", "name": "name"}),
    "obs_type": ("type", {"type_pk": "typePK", "type_id": "typeID", "name": "name", "description": "description",
                          "unit_pk": "unitPK"}),
    "obs_method": ("method", {"method_pk": "methodPK", "method_id": "methodID", "name": "name",
                              "description": "description", "reference": "reference"}),
    "type_method": ("type_method", {"type_pk": "typePK", "method_pk": "methodPK"}),
    "obs_system": ("system", {"system_pk": "systemPK", "system_id": "systemID", "description": "description"}),
    "obs_sample": ("sample", {"sample_pk": "samplePK", "system_pk": "systemPK", "sample_id": "sampleID"}),
    "site": ("site", {"site_pk": "sitePK", "site_id": "siteID", "name": "name", "location": "location",
                      "height": "height", "ground_relationship": "ground_relationship"}),
    "observation": ("observation", {"site_pk": "sitePK", "type_pk": "typePK", "method_pk": "methodPK",
                                    "sample_pk": "samplePK", "time": "time", "value": "value", "error": "error"}),
}


def write_copy_files(df: DataFrame, table: str, folder: str) -> None:
    """Write one stored table under ``folder``, without a header.

    Points go as hexadecimal EWKB, which a geography column takes, and times
    with microseconds and their offset.  Empty texts are quoted, nulls aren't.
    """
    name, columns = TABLES[table]
    out = df.select(*[(F.hex(c) if c == "location" else F.col(c)).alias(to) for c, to in columns.items()])
    (out.write.mode("errorifexists").option("escape", '"').option("emptyValue", '""')
     .option("positiveInf", "Infinity").option("negativeInf", "-Infinity")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(f"{folder}/{name}"))


def write_store(store: Store, observation: DataFrame, folder: str) -> None:
    """Write the catalogue, the sites and keyed observations under ``folder``."""
    for table in TABLES:
        write_copy_files(observation if table == "observation" else store.table(table), table, folder)

"""Builders of small delivery listings and stores for the tests.

All file contents built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from obsflow.schemas import TABLES
from obsflow.sources.tables import Store, read_store

VALID_CSV = (
    "date time, e (mm), error (mm)\n"
    "2015-07-01T00:00:00.000000Z,-0.11,1.22\n"
    "2015-07-02T00:00:00.000000Z,-1.41,1.28\n"
    "2015-07-03T00:00:00.000000Z,1.2,1.34\n"
    "2015-07-04T00:00:00.000000Z,-0.0,1.3\n"
    "2015-07-05T00:00:00.000000Z,2.5,1.31\n"
    "2015-07-06T00:00:00.000000Z,0.43,1.29\n"
    "2015-07-07T00:00:00.000000Z,-0.66,1.27\n"
)


def sidecar(site="TST1", type_id="e", method="ppp-a1", extra="", name="Test Site",
            coords="[175.5, -39.3]", geo="Point") -> str:
    return (f'{{"type": "{geo}", "coordinates": {coords}, "properties": '
            f'{{"siteID": "{site}", "name": "{name}", "height": 12.5, '
            f'"groundRelationship": -1.0, "typeID": "{type_id}", "methodID": "{method}"'
            f'{extra}, "networkID": "XX"}}}}')


def listing(spark: SparkSession, files: dict[str, str]):
    """A delivery listing: ``{"batch/name": content}``."""
    rows = []
    for path, content in files.items():
        batch = path.split("/")[0]
        rows.append((path, batch, dt.datetime(2024, 1, 1), len(content.encode()), content))
    return spark.createDataFrame(rows, TABLES["delivery_files"])


def store_with(spark: SparkSession, catalogue_location: str, observation=None, site=None) -> Store:
    """The catalogue of ``catalogue_location`` with given (default empty) tables."""
    base = read_store(spark, catalogue_location)
    empty_obs = spark.createDataFrame([], TABLES["observation"])
    empty_site = spark.createDataFrame([], TABLES["site"])
    fields = {n: getattr(base, n) for n in base.__dataclass_fields__}
    fields["observation"] = observation if observation is not None else empty_obs
    fields["site"] = site if site is not None else empty_site
    return Store(**fields)

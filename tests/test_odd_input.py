"""Input that strict parsers and streams must not misread; made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from deliveries import VALID_CSV, sidecar
from obsflow.functions.geojson import decode_document
from obsflow.functions.numbers import parse_double
from obsflow.functions.timefmt import parse_rfc3339
from obsflow.jobs import load_directory
from obsflow.operators.series import step_offset_detection
from obsflow.sources.archives import filter_notifications
from obsflow.sources.deliveries import discover_files, list_directories


def test_fields_with_a_final_carriage_return_fail(spark):
    row = spark.createDataFrame([("2024-01-01T00:00:00Z\r", "1.5\r", "nan\r")], "t string, v string, n string")
    assert row.select(parse_rfc3339(F.col("t"))["ok"], parse_double(F.col("v"))["ok"],
                      parse_double(F.col("n"))["ok"]).first()[:] == (False, False, False)


def test_sidecar_with_half_a_surrogate_or_a_huge_unknown_number():
    text = r'{"type":"Point","coordinates":[1,2],"other":1e999,"properties":{"name":"a\ud83d","height":%s}}'
    good = decode_document(text % "1")
    assert good["parse_ok"] and "a�" in good.values()
    assert not decode_document(text % "1e999")["parse_ok"]


def test_notification_with_text_after_the_object(spark):
    body = '{"Records":[{"eventName":"ObjectCreated:Put","s3":{"bucket":{"name":"b"},"object":{"key":"k"}}}]}'
    rows = [("good", None, body), ("tail", None, body + " x"), ("two", None, f"{body},{body}"), ("none", None, None)]
    found = filter_notifications(spark.createDataFrame(rows, "message_id string, received_at timestamp, body string"))
    assert {r.message_id: (r.created, r.archive_key) for r in found.collect()} == {
        "good": (True, "k"), "tail": (False, None), "two": (False, None), "none": (False, None)}


def test_every_file_name_counts_but_not_subdirectories(spark, scratch):
    for name in ("b1/a b.csv", "b1/_a.csv", "b1/.b.csv", "b1/old/w.csv"):
        os.makedirs(os.path.dirname(f"{scratch}/{name}"), exist_ok=True)
        with open(f"{scratch}/{name}", "w") as out:
            out.write("time,value,error\n")
    found = discover_files(list_directories(spark, f"{scratch}/*")).collect()
    assert sorted(r.file for r in found) == [".b.csv", "_a.csv", "a b.csv"]


@pytest.mark.parametrize("mode", ["upsert", "sync"])
def test_directory_is_loaded_from_its_files(spark, scratch, mode):
    files = {"drop/b1/a b.csv": VALID_CSV, "drop/b1/a b.json": sidecar(site="DIR1"),
             "drop/b1/old/w.csv": VALID_CSV, "drop/b1/old/w.json": sidecar(site="DIR2")}
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{scratch}/{name}"), exist_ok=True)
        with open(f"{scratch}/{name}", "w") as out:
            out.write(text)
    loaded = load_directory(spark, f"{scratch}/drop/*", data_dir("sf0.001"), mode, f"{scratch}/out")
    rows = loaded.where(F.col("site_id").isin("DIR1", "DIR2")).select("site_id", "value").collect()
    assert sorted(r.value for r in rows) == [-1.41, -0.66, -0.11, -0.0, 0.43, 1.2, 2.5]
    assert {r.site_id for r in rows} == {"DIR1"}


def test_both_of_two_steps_are_found(spark):
    days = spark.range(400).withColumn("time", F.timestamp_seconds(F.col("id") * 86_400))
    level = F.when(F.col("id") >= 300, 24.0).when(F.col("id") >= 100, 9.0).otherwise(0.0)
    obs = days.select(*[F.lit(c).alias(c) for c in ("site_id",)], F.lit("e").alias("type_id"),
                      F.lit("m").alias("method_id"), F.lit("s").alias("system_id"), F.lit("n").alias("sample_id"),
                      "time", (level + F.col("id") % 2 * 0.1).alias("value"), F.lit(1.0).alias("error"))
    assert sorted(round(r.offset) for r in step_offset_detection(obs).collect()) == [9, 15]


def test_step_is_found_in_a_series_with_missing_days(spark):
    days = spark.range(200).filter("id % 10 in (0, 3, 4, 8)").withColumn("time", F.timestamp_seconds(F.col("id") * 86_400))
    obs = days.select(F.lit("x").alias("site_id"), F.lit("e").alias("type_id"), F.lit("m").alias("method_id"),
                      F.lit("s").alias("system_id"), F.lit("n").alias("sample_id"), "time",
                      (F.when(F.col("id") >= 100, 9.0).otherwise(0.0) + F.col("id") % 3 * 0.1).alias("value"),
                      F.lit(1.0).alias("error"))
    found = step_offset_detection(obs).collect()
    assert [(str(r.epoch), round(r.offset)) for r in found] == [("1970-04-11", 9)]

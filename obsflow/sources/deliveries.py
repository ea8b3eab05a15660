"""Delivery directories: listing, pairing and scanning observation files.

A delivery is a directory (``batch``) of files ``batch/name``.  Each
observation file ``X.csv`` comes with a GeoJSON sidecar ``X.json`` that names
its site and series.  The functions here take a *listing* DataFrame with
columns ``path, batch, modified, length, content`` - one row per file, with
the text content - and derive load units from it.  :func:`list_directories`
builds such a listing from real directories; the ``delivery_files`` table already has that shape.
"""

from __future__ import annotations

import itertools
import re
import uuid

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions.geojson import decode_sidecar
from obsflow.functions.shipping import ship_by_value
from obsflow.functions.text import field_at, field_count, record_lines
from obsflow.sources.folders import hadoop_path

ship_by_value(__name__)


BATCH_BYTES = 1 << 24  # of file contents that are handed on at once


def _file_system(path: str):
    """The Arrow file system of a path, and a function from paths to its own names."""
    found = re.match(r"([A-Za-z][\w+.-]*)://([^/]*)|([A-Za-z][\w+.-]*):", path)
    if not found or (found[1] or found[3]) == "file":
        return pyarrow.fs.LocalFileSystem(), lambda p: re.sub("^file:(//)?", "", p)
    own, _ = pyarrow.fs.FileSystem.from_uri(f"{found[0]}/")
    bucket = "" if own.type_name == "hdfs" else found[2]
    return own, lambda p: bucket + p[len(found[0]):]


def _list_files(batches):
    """The files that lie directly in each directory."""
    for given in batches:
        for batch in given.column(0).to_pylist():
            own, name = _file_system(batch)
            files = [f for f in own.get_file_info(pyarrow.fs.FileSelector(name(batch))) if f.is_file]
            yield pa.RecordBatch.from_arrays(
                [pa.array([f"{batch}/{f.base_name}" for f in files], pa.string()), pa.array([batch] * len(files), pa.string()),
                 pa.array([f.mtime_ns // 1000 for f in files], pa.timestamp("us", "UTC")),
                 pa.array([f.size for f in files], pa.int64())], ["path", "batch", "modified", "length"])


def _read_files(batches):
    """The listing of files, with their contents as text."""
    for given in batches:
        held, start, content = 0, 0, []
        for at, (path, size) in enumerate(zip(given.column(0).to_pylist(), given.column(3).to_pylist(), strict=True), 1):
            own, name = _file_system(path)
            with own.open_input_stream(name(path), compression=None) as file:
                content.append(file.read().decode("utf-8", errors="replace"))
            held += size
            if held > BATCH_BYTES or at == given.num_rows:
                part = given.slice(start, at - start)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(content, pa.string())],
                                                 [*given.schema.names, "content"])
                held, start, content = 0, at, []


def list_directories(spark: SparkSession, pattern: str) -> DataFrame:
    """Listing of the files in each directory that matches the glob ``pattern``.

    ``/spool/drop/*`` names delivery directories; their own subdirectories are
    left out.  Spark's file sources pass over names that start with ``_`` or
    ``.``, so tasks list and read the files themselves, first the directories
    and then the files spread over tasks.  Any local, HDFS, S3 or GCS path will do.
    """
    fs, path = hadoop_path(spark, pattern)
    found = [s.getPath().toString() for s in fs.globStatus(path) or [] if s.isDirectory()]
    files = "path string, batch string, modified timestamp, length long"
    directories = spark.createDataFrame([(d,) for d in found], "batch string").repartition("batch")
    return (directories.mapInArrow(_list_files, files).repartition("path")
            .mapInArrow(_read_files, f"{files}, content string"))


def _write_lines(batches):
    """Write runs of rows with one path to its file, which gets its name when it is whole."""
    path = held = file = own = name = None

    def finish():
        if file is not None:
            file.close()
            own.move(held, name(path))

    for batch in batches:
        rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
        for next_path, run in itertools.groupby(rows, key=lambda row: row[0]):
            if next_path != path:
                finish()
                path = next_path
                own, name = _file_system(path)
                held = f"{name(path)}.{uuid.uuid4().hex}"
                own.create_dir(name(path.rsplit("/", 1)[0]), recursive=True)
                file = own.open_output_stream(held, compression=None)
            file.write("".join(f"{line}\n" for _, line in run).encode())
        yield batch.select([0]).slice(0, 0)
    finish()


def write_lines(lines: DataFrame, order: str) -> None:
    """Write each ``line`` to the file that its ``path`` names, by ascending ``order``.

    One task writes a whole file, line by line; a task that runs again
    replaces its files by equal ones.
    """
    (lines.repartition("path").sortWithinPartitions("path", order).select("path", "line")
     .mapInArrow(_write_lines, "path string").write.format("noop").mode("overwrite").save())


def with_name(files: DataFrame) -> DataFrame:
    """Add ``name``: the path after ``batch`` and ``/`` (may hold a ``/``)."""
    return files.withColumn(
        "name", F.substring(F.col("path"), F.length("batch") + 2, 1 << 30))


def discover_files(files: DataFrame) -> DataFrame:
    """Observation files offered for loading: ``(batch, file, stem, length)``.

    Kept: top-level names (no ``/``) ending in ``.csv`` (case-sensitive) with
    a length above zero.  Names are kept byte for byte.
    """
    f = with_name(files.select("path", "batch", "length"))
    kept = f.filter(~F.col("name").contains("/") & F.col("name").endswith(".csv")
                    & (F.col("length") > 0))
    return kept.select(
        "batch", F.col("name").alias("file"),
        F.expr("substring(name, 1, length(name) - 4)").alias("stem"), "length")


def _sidecars(files: DataFrame) -> DataFrame:
    f = with_name(files.select("path", "batch"))
    return (f.filter(~F.col("name").contains("/") & F.col("name").endswith(".json"))
            .select("batch", F.expr("substring(name, 1, length(name) - 5)").alias("stem"),
                    F.col("path").alias("json_path")))


def pair_files(files: DataFrame) -> DataFrame:
    """Load units: each discovered CSV with the same-stem sidecar of its batch.

    ``(batch, stem, csv_path, json_path)``.  Sidecars without a CSV and CSVs
    without a sidecar give no row.
    """
    csv = discover_files(files).select(
        "batch", "stem", F.concat_ws("/", "batch", "file").alias("csv_path"))
    return csv.join(_sidecars(files), ["batch", "stem"], "inner")


def missing_sidecars(files: DataFrame) -> DataFrame:
    """CSVs without a sidecar, with the number of files their batch blocks."""
    disc = discover_files(files)
    missing = disc.join(_sidecars(files), ["batch", "stem"], "left_anti")
    per_batch = disc.groupBy("batch").agg(F.count(F.lit(1)).alias("blocked_files"))
    return (missing.join(per_batch, "batch")
            .select("batch", "file", F.lit("missing_sidecar").alias("code"),
                    "blocked_files"))


PART_BYTES = 1 << 23  # of file contents that one task checks


def parts(files: DataFrame) -> int:
    """How many parts hold the contents of a listing if one has about ``PART_BYTES``.

    Contents compress so well that parts sized by their shuffled bytes, as
    Spark does by default, would give one task more the larger a delivery is.
    """
    return (files.agg(F.sum("length")).first()[0] or 0) // PART_BYTES + 1


def load_units(files: DataFrame) -> DataFrame:
    """One row per discovered observation file with its sidecar, if any.

    ``(batch, stem, file, csv_path, json_path, csv_content, json_content)``;
    ``json_path`` is null when the batch holds no ``stem.json``.  The join on
    ``(batch, stem)`` is the only shuffle of file content: every per-file
    check downstream groups by the same columns and reuses its partitioning.
    """
    f = with_name(files.select("path", "batch", "length", "content"))
    top = ~F.col("name").contains("/")
    csv = (f.filter(top & F.col("name").endswith(".csv") & (F.col("length") > 0))
           .select("batch", F.expr("substring(name, 1, length(name) - 4)").alias("stem"),
                   F.col("name").alias("file"), F.col("path").alias("csv_path"),
                   F.col("content").alias("csv_content")))
    js = (f.filter(top & F.col("name").endswith(".json"))
          .select("batch", F.expr("substring(name, 1, length(name) - 5)").alias("stem"),
                  F.col("path").alias("json_path"), F.col("content").alias("json_content")))
    return csv.join(js, ["batch", "stem"], "left")


def records(units: DataFrame, include_header: bool = False) -> DataFrame:
    """One row per CSV record: ``(batch, stem, file, row, line, n_fields)``.

    ``row`` numbers data records from 1 in file order; the header is row 0
    and is dropped unless ``include_header``.  ``n_fields`` is null for
    malformed quoting.  Records are numbered by array position within the
    file's own row, so no window or shuffle is needed.
    """
    rec = units.select("batch", "stem", "file", F.posexplode(
        record_lines(F.col("csv_content"))).alias("row", "line"))
    if not include_header:
        rec = rec.filter(F.col("row") > 0)
    return rec.select("batch", "stem", "file", F.col("row").cast("int").alias("row"), "line",
                      field_count(F.col("line")).alias("n_fields"))


def raw_records(units: DataFrame) -> DataFrame:
    """Data records with their raw fields (set only for three-field records)."""
    three = F.col("n_fields") == 3
    return records(units).select(
        "batch", "stem", "file", "row", "n_fields",
        *[F.when(three, field_at(F.col("line"), i)).alias(n)
          for i, n in [(1, "time_raw"), (2, "value_raw"), (3, "error_raw")]])


def scan_observation_csv(files: DataFrame) -> DataFrame:
    """Numbered raw data records of every discovered observation file.

    Lines end at LF (one CR before it is dropped), blank lines are skipped and
    not numbered, the first remaining line (header) is dropped whatever it
    holds.  Fields follow CSV quoting; ``time_raw``, ``value_raw`` and
    ``error_raw`` are set only for three-field records.  Nothing is typed.
    """
    return raw_records(load_units(files)).drop("stem")


def decoded_sidecars(units: DataFrame) -> DataFrame:
    """Decoded sidecar of every load unit that has one, keyed by (batch, stem)."""
    return (units.filter(F.col("json_path").isNotNull())
            .select("batch", "stem", "file",
                    decode_sidecar(F.col("json_content")).alias("d"))
            .select("batch", "stem", "file", "d.*"))


def scan_source_json(files: DataFrame) -> DataFrame:
    """Decode the sidecar of every load unit into site and series properties.

    Keys match without regard to case; ``parse_ok`` is false for documents
    that are not one JSON object or give a known key the wrong JSON type, and
    then every other column is null.  System and sample IDs stay ``''`` when
    missing (the defaults are applied by the checks).
    """
    return decoded_sidecars(load_units(files)).drop("file")

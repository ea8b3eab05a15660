"""File checks of delivered observation files and their sidecars.

Checks return rows describing problems instead of raising, so one job reports
on every file.  Record-level work is row-local (explode from the file's own
row); per-file aggregates group by ``(batch, stem)``, the key the load units
were paired on, so they reuse that partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.functions.numbers import parse_double
from obsflow.functions.timefmt import parse_rfc3339
from obsflow.functions.text import record_lines, three_fields
from obsflow.sources.deliveries import decoded_sidecars, records

# Record-level failures, in the order they are tested within one record.
ROW_CODES = ["bad_time", "bad_value", "nan_value", "bad_error", "nan_error"]
# Per-file verdict codes, in the order the loader tests them.
FILE_CODES = ["missing_sidecar", "bad_json", "not_point", "bad_coordinates", "bad_record",
              *ROW_CODES, "duplicate_time", "unknown_type_method", "unknown_sample"]


def typed_lines(units: DataFrame) -> DataFrame:
    """Every record of every file (header = row 0), typed where it can be.

    Adds ``time_ok, time, second_key, second_micros, value_ok, value,
    error_ok, error`` and ``row_code`` (the first failure of the record in
    the order of :data:`ROW_CODES`) for data records with three fields; they
    are null for the header and for records of another shape.
    """
    rec = records(units, include_header=True)
    typable = (F.col("row") > 0) & F.coalesce(F.col("n_fields") == 3, F.lit(False))
    rec = rec.select("batch", "stem", "file", "row", "n_fields",
                     F.when(typable, three_fields(F.col("line"))).alias("f"))
    rec = rec.select("batch", "stem", "file", "row", "n_fields",
                     *[F.get("f", i).alias(n)
                       for i, n in [(0, "time_raw"), (1, "value_raw"), (2, "error_raw")]])
    # Each parse is one struct column; its fields are read in a later
    # projection so the parse runs once per record.
    parsed = rec.select(
        "*", parse_rfc3339(F.col("time_raw")).alias("t"),
        parse_double(F.col("value_raw")).alias("v"),
        parse_double(F.col("error_raw")).alias("e"))
    typed = parsed.select(
        "batch", "stem", "file", "row", "n_fields", "time_raw", "value_raw", "error_raw",
        F.when(F.col("time_raw").isNotNull(), F.col("t.ok")).alias("time_ok"),
        F.col("t.time").alias("time"), F.col("t.second_key").alias("second_key"),
        F.col("t.second_micros").alias("second_micros"),
        F.when(F.col("value_raw").isNotNull(), F.col("v.ok")).alias("value_ok"),
        F.col("v.value").alias("value"),
        F.when(F.col("error_raw").isNotNull(), F.col("e.ok")).alias("error_ok"),
        F.col("e.value").alias("error"))
    code = (F.when(~F.col("time_ok"), "bad_time")
            .when(~F.col("value_ok"), "bad_value")
            .when(F.isnan("value"), "nan_value")
            .when(~F.col("error_ok"), "bad_error")
            .when(F.isnan("error"), "nan_error"))
    return typed.withColumn("row_code", code)


def typed_records(units: DataFrame) -> DataFrame:
    """Three-field data records with typed fields (see :func:`typed_lines`)."""
    return typed_lines(units).filter((F.col("row") > 0) & (F.col("n_fields") == 3))


def check_record_shape(units: DataFrame) -> DataFrame:
    """Records (header = row 0) without exactly three fields, and empty files.

    ``(batch, file, row, n_fields, code)`` with code ``bad_record``;
    ``n_fields`` is null for malformed quoting.  A file with no non-empty
    line gives one row with ``row`` and ``n_fields`` null.
    """
    bad = (records(units, include_header=True)
           .filter(F.col("n_fields").isNull() | (F.col("n_fields") != 3))
           .select("batch", "file", "row", "n_fields"))
    empty = (units.filter(F.size(record_lines(F.col("csv_content"))) == 0)
        .select("batch", "file", F.lit(None).cast("int").alias("row"),
                F.lit(None).cast("int").alias("n_fields")))
    return bad.unionByName(empty).withColumn("code", F.lit("bad_record"))


def type_time_column(units: DataFrame) -> DataFrame:
    return typed_records(units).select("batch", "file", "row", "time_ok", "time", "second_key")


def type_measure_columns(units: DataFrame) -> DataFrame:
    return typed_records(units).select(
        "batch", "file", "row", "value_ok", "value", "error_ok", "error")


def reject_nan(units: DataFrame) -> DataFrame:
    """``nan_value`` / ``nan_error`` rows; infinities and negatives pass."""
    t = typed_records(units)
    nv = t.filter(F.col("value_ok") & F.isnan("value")).select(
        "batch", "file", "row", F.lit("nan_value").alias("code"))
    ne = t.filter(F.col("error_ok") & F.isnan("error")).select(
        "batch", "file", "row", F.lit("nan_error").alias("code"))
    return nv.unionByName(ne)


def file_stats(units: DataFrame) -> DataFrame:
    """Per-file CSV facts, one aggregation grouped by ``(batch, stem)``.

    ``n_lines`` (header included), ``bad_record_row`` (lowest record without
    three fields, 0 for the header), ``first_row_error`` (struct of the
    lowest data row with a failure, its code and raw fields), ``n_rows``
    (data records), ``duplicates`` (time-ok records minus distinct written
    seconds), ``utc_collisions`` (time-ok records minus distinct UTC
    seconds) and ``non_finite`` (some value or error infinite).  Files with
    no non-empty line have no row here.
    """
    typed = typed_lines(units)
    three = F.coalesce(F.col("n_fields") == 3, F.lit(False))
    n_time_ok = F.count(F.when(F.col("time_ok"), 1))
    return typed.groupBy("batch", "stem").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min(F.when(~three, F.col("row"))).alias("bad_record_row"),
        F.count(F.when(F.col("row") > 0, 1)).alias("n_rows"),
        F.min(F.when(F.col("row_code").isNotNull(), F.struct(
            "row", F.array_position(F.array(*[F.lit(c) for c in ROW_CODES]),
                                    F.col("row_code")).alias("sub"),
            "row_code", "time_raw", "value_raw", "error_raw"))).alias("first_row_error"),
        # Distinct counts per file from the file's own key sets: the rows of
        # one file already sit in one task after the pairing shuffle, so no
        # further shuffle of records is needed (a set holds at most one
        # file's keys).
        (n_time_ok - F.size(F.collect_set("second_key"))).alias("duplicates"),
        (n_time_ok - F.size(F.collect_set("second_micros"))).alias("utc_collisions"),
        F.coalesce(F.max(F.when(F.col("value_ok") & F.col("error_ok"),
                                (F.abs("value") == F.lit(float("inf")))
                                | (F.abs("error") == F.lit(float("inf"))))),
                   F.lit(False)).alias("non_finite"))


def duplicate_timestamps(units: DataFrame) -> DataFrame:
    """Files whose time-ok records repeat a written second: ``duplicate_time``."""
    typed = typed_records(units).filter(F.col("time_ok"))
    return (typed.groupBy("batch", "stem", "file")
            .agg((F.count(F.lit(1)) - F.size(F.collect_set("second_key"))).alias("duplicates"))
            .filter(F.col("duplicates") > 0)
            .select("batch", "file", "duplicates", F.lit("duplicate_time").alias("code")))


def geometry_code(geo_type, coordinates):
    return (F.when(~geo_type.eqNullSafe(F.lit("Point")), F.lit("not_point"))
            .when(coordinates.isNull() | (F.size(coordinates) != 2), F.lit("bad_coordinates")))


def check_point_geometry(units: DataFrame) -> DataFrame:
    """Decoded sidecars that are not a Point with exactly two coordinates."""
    s = decoded_sidecars(units).filter("parse_ok")
    return (s.select("batch", "stem",
                     geometry_code(F.col("geo_type"), F.col("coordinates")).alias("code"))
            .filter(F.col("code").isNotNull()))


def defaulted(col: str):
    """``none`` for an empty (or missing) ID, else the ID unchanged."""
    return F.when(F.col(col) == "", F.lit("none")).otherwise(F.col(col))


def default_sample_system(units: DataFrame) -> DataFrame:
    s = decoded_sidecars(units).filter("parse_ok")
    return s.select("batch", "stem", defaulted("system_id").alias("system_id"),
                    defaulted("sample_id").alias("sample_id"))


def allowed_pairs(obs_type: DataFrame, obs_method: DataFrame,
                  type_method: DataFrame) -> DataFrame:
    """Distinct ``(type_id, method_id)`` pairs the catalogue allows (small)."""
    return (type_method.join(obs_type.select("type_pk", "type_id"), "type_pk")
            .join(obs_method.select("method_pk", "method_id"), "method_pk")
            .select("type_id", "method_id").distinct())


def known_samples(obs_system: DataFrame, obs_sample: DataFrame) -> DataFrame:
    """Distinct ``(system_id, sample_id)`` pairs, under any system row (small)."""
    return (obs_sample.join(obs_system.select("system_pk", "system_id"), "system_pk")
            .select("system_id", "sample_id").distinct())


def check_type_method(units: DataFrame, store) -> DataFrame:
    s = decoded_sidecars(units).filter("parse_ok")
    pairs = F.broadcast(allowed_pairs(store.obs_type, store.obs_method, store.type_method))
    return (s.join(pairs, ["type_id", "method_id"], "left_anti")
            .select("batch", "stem", "type_id", "method_id",
                    F.lit("unknown_type_method").alias("code")))


def check_sample_system(units: DataFrame, store) -> DataFrame:
    s = default_sample_system(units)
    known = F.broadcast(known_samples(store.obs_system, store.obs_sample))
    return (s.join(known, ["system_id", "sample_id"], "left_anti")
            .select("batch", "stem", "system_id", "sample_id",
                    F.lit("unknown_sample").alias("code")))


def file_facts(units: DataFrame, store=None) -> DataFrame:
    """Everything the verdicts need, one row per discovered observation file.

    Sidecar decode, per-file CSV statistics and (with a ``store``) the two
    catalogue lookups, joined on ``(batch, stem)``.  Then three codes, each
    the first failure in the loader's order:

    * ``code_local`` - file checks only (missing sidecar, sidecar, record
      shape, field failures, repeated seconds);
    * ``code`` - the same plus the catalogue checks (type/method pair, then
      sample), when a store is given;
    * ``fault`` - for passing files, what series replacement would still
      reject on write: ``empty_sync``, ``non_finite`` or ``key_collision``.
    """
    side = decoded_sidecars(units).drop("file")
    stats = file_stats(units)
    base = (units.select("batch", "stem", "file", "json_path")
            .join(side, ["batch", "stem"], "left")
            .join(stats, ["batch", "stem"], "left")
            .withColumn("system_id", defaulted("system_id"))
            .withColumn("sample_id", defaulted("sample_id")))
    if store is not None:
        pairs = F.broadcast(allowed_pairs(store.obs_type, store.obs_method, store.type_method)
                            .withColumn("pair_ok", F.lit(True)))
        known = F.broadcast(known_samples(store.obs_system, store.obs_sample)
                            .withColumn("sample_ok", F.lit(True)))
        base = (base.join(pairs, ["type_id", "method_id"], "left")
                .join(known, ["system_id", "sample_id"], "left"))
        catalogue = (F.when(F.col("pair_ok").isNull(), "unknown_type_method")
                     .when(F.col("sample_ok").isNull(), "unknown_sample"))
    else:
        catalogue = F.lit(None).cast("string")
    fre = F.col("first_row_error")
    geo = geometry_code(F.col("geo_type"), F.col("coordinates"))
    empty = F.col("n_lines").isNull()
    local = (F.when(F.col("json_path").isNull(), "missing_sidecar")
             .when(~F.col("parse_ok"), "bad_json")
             .when(geo.isNotNull(), geo)
             .when(empty | F.col("bad_record_row").isNotNull(), "bad_record")
             .when(fre.isNotNull(), fre["row_code"])
             .when(F.col("duplicates") > 0, "duplicate_time"))
    facts = base.withColumn("code_local", local).withColumn(
        "code", F.coalesce(F.col("code_local"), catalogue))
    fault = (F.when(F.col("code").isNotNull(), F.lit(None).cast("string"))
             .when(F.coalesce(F.col("n_rows"), F.lit(0)) == 0, "empty_sync")
             .when(F.col("non_finite"), "non_finite")
             .when(F.col("utc_collisions") > 0, "key_collision"))
    return facts.withColumn("fault", fault)


def verdict_of(facts: DataFrame, code_col: str = "code", *more: str) -> DataFrame:
    """``(batch, stem, file, ok, code, row, detail)`` from :func:`file_facts`.

    ``row`` is set for record-shape and field failures (0 for the header).
    ``more`` names further columns of the facts to keep.
    """
    code = F.col(code_col)
    fre = F.col("first_row_error")
    empty = F.col("n_lines").isNull()
    row = (F.when(code == "bad_record", F.col("bad_record_row"))
           .when(code.isin(*ROW_CODES), fre["row"]))
    raw_field = (F.when(code == "bad_time", fre["time_raw"])
                 .when(code.isin("bad_value", "nan_value"), fre["value_raw"])
                 .otherwise(fre["error_raw"]))
    detail = (F.when(code == "missing_sidecar", F.lit("no sidecar with the same stem"))
              .when(code == "bad_json", F.lit("sidecar is not a decodable GeoJSON object"))
              .when(code == "not_point",
                    F.format_string("geometry type %s is not Point", F.col("geo_type")))
              .when(code == "bad_coordinates", F.format_string(
                  "%d coordinates, need 2", F.coalesce(F.size("coordinates"), F.lit(0))))
              .when(code == "bad_record", F.when(
                  empty, F.lit("file has no records")).otherwise(
                  F.format_string("record %d does not have 3 fields", F.col("bad_record_row"))))
              .when(code.isin(*ROW_CODES), F.format_string(
                  "%s in row %d: %s", code, fre["row"], raw_field))
              .when(code == "duplicate_time",
                    F.format_string("found %d duplicate timestamp(s)", F.col("duplicates")))
              .when(code == "unknown_type_method", F.format_string(
                  "type %s with method %s is not in the catalogue",
                  F.col("type_id"), F.col("method_id")))
              .when(code == "unknown_sample", F.format_string(
                  "sample %s of system %s is not in the catalogue",
                  F.col("sample_id"), F.col("system_id"))))
    return facts.select("batch", "stem", "file", code.isNull().alias("ok"),
                        code.alias("code"), row.cast("int").alias("row"),
                        detail.alias("detail"), *more)


def verdicts(units: DataFrame, store=None) -> DataFrame:
    """One verdict per discovered observation file: the first failure.

    Codes are tested in the order of :data:`FILE_CODES`; the catalogue
    checks run only when ``store`` is given.
    """
    return verdict_of(file_facts(units, store))


def write_time_faults(facts: DataFrame) -> DataFrame:
    """Passing files that series replacement would still reject on write."""
    return (facts.filter(F.col("fault").isNotNull())
            .select("batch", "stem", "file", F.col("fault").alias("code")))

"""Column expressions for splitting delivered text files into CSV records.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation.  A file's lines are an array in its own row; records are
numbered by position in that array, which needs neither a window nor a
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field: a double-quoted field, where a doubled quote stands for one
# quote and commas are allowed, or an unquoted field without commas or quotes.
QUOTED = r'"(?:[^"]++|"")*+"'
PLAIN = r'[^,"]*+'
FIELD = rf"(?:{QUOTED}|{PLAIN})"
# A quoted field counts only when it spans a whole field (line start or comma
# before it, comma or line end after it).
BOUNDED_QUOTED = rf'(?<=^|,){QUOTED}(?=,|$)'
THREE_FIELDS = rf"^({FIELD}),({FIELD}),({FIELD})$"


def record_lines(content: Column) -> Column:
    """Non-empty lines of a file: split at LF, drop one trailing CR per line.

    Blank lines are removed before numbering, so position 0 is the header and
    position ``i`` the ``i``-th data record.
    """
    lines = F.transform(F.split(content, "\n", -1), lambda l: F.when(
        l.endswith("\r"), F.substr(l, F.lit(1), F.length(l) - 1))
        .otherwise(l))
    return F.filter(lines, lambda l: l != F.lit(""))


def field_count(line: Column) -> Column:
    """Number of CSV fields in a line, or null when its quoting is malformed.

    Lines without quotes (the common case) are counted by splitting at
    commas.  Otherwise well-formed quoted fields are blanked first; any quote
    left over is a bare or unterminated quote, which makes the record
    malformed.
    """
    blanked = F.regexp_replace(line, BOUNDED_QUOTED, "")
    quoted = F.when(blanked.contains('"'), F.lit(None).cast("int")).otherwise(
        F.size(F.split(blanked, ",", -1)).cast("int"))
    return F.when(~line.contains('"'), F.size(F.split(line, ",", -1)).cast("int")).otherwise(
        quoted)


def unquote(field: Column) -> Column:
    """Strip the surrounding quotes of a quoted field and undouble its quotes."""
    body = F.substring(field, F.lit(2), F.length(field) - 2)
    return F.when(field.startswith('"'), F.regexp_replace(body, '""', '"')).otherwise(field)


def three_fields(line: Column) -> Column:
    """The three fields of a three-field record as an array, quoting removed."""
    plain = F.split(line, ",", -1)
    # Quotes are rare, so this branch adds one short expression to every job that reads records.
    quoted = F.transform(F.array(F.lit(1), F.lit(2), F.lit(3)), lambda i: unquote(
        F.call_function("regexp_extract", line, F.lit(THREE_FIELDS), i)))
    return F.when(~line.contains('"'), plain).otherwise(quoted)


def field_at(line: Column, i: int) -> Column:
    """Field ``i`` (1-based) of a three-field record, with CSV quoting removed."""
    return unquote(F.regexp_extract(line, THREE_FIELDS, i))

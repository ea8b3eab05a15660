"""Decoding GeoJSON site sidecars with case-insensitive keys and type checks.

A sidecar is a small JSON document; decoding runs as an Arrow-batched pandas
UDF over the sidecar column, one call per batch of documents.  Object keys
match known names without regard to case (the last matching key wins),
unknown keys are ignored, and a known key holding the wrong JSON type makes
the whole document undecodable.  Missing or JSON-null text decodes to ``''``
and a missing or null number to ``0``, as a zero-valued record would.
"""

from __future__ import annotations

import json
import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsflow.functions.shipping import ship_by_value

ship_by_value(__name__)

# Known text and number keys inside ``properties``: (lower-cased key, column).
TEXT_PROPERTIES = [
    ("siteid", "site_id"), ("name", "name"), ("typeid", "type_id"),
    ("methodid", "method_id"), ("systemid", "system_id"), ("sampleid", "sample_id"),
]
NUMBER_PROPERTIES = [("height", "height"), ("groundrelationship", "ground_relationship")]

SIDECAR_TYPE = T.StructType(
    [T.StructField("parse_ok", T.BooleanType()),
     T.StructField("geo_type", T.StringType()),
     T.StructField("coordinates", T.ArrayType(T.DoubleType()))]
    + [T.StructField(c, T.StringType()) for _, c in TEXT_PROPERTIES]
    + [T.StructField(c, T.DoubleType()) for _, c in NUMBER_PROPERTIES])


class _Bad(ValueError):
    pass


def _reject_constant(name: str):
    raise _Bad(name)


def _pairs(pairs):
    # Keep every member in document order, repeated keys included.
    return ("object", pairs)


def _member(obj, key: str):
    """Last member whose name matches ``key`` case-insensitively."""
    found = None
    for k, v in obj[1]:
        if k.lower() == key:
            found = (v,)
    return found


def _is_number(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _text(obj, key: str) -> str:
    m = _member(obj, key) if obj is not None else None
    if m is None or m[0] is None:
        return ""
    if isinstance(m[0], str):
        # An escape may name half a surrogate pair, which no text can hold.
        return m[0].encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    raise _Bad(key)


def _number(obj, key: str) -> float:
    m = _member(obj, key) if obj is not None else None
    if m is None or m[0] is None:
        return 0.0
    if _is_number(m[0]):
        x = float(m[0])
        if math.isinf(x):
            raise _Bad(key)
        return x
    raise _Bad(key)


def decode_document(text: str | None) -> dict:
    """Decode one sidecar; ``parse_ok`` false and nulls when it cannot be."""
    bad = {"parse_ok": False}
    if text is None:
        return bad
    try:
        doc = json.loads(text, object_pairs_hook=_pairs, parse_constant=_reject_constant,
                         parse_float=float, parse_int=int)
        if not (isinstance(doc, tuple) and doc[0] == "object"):
            return bad
        geo_type = _text(doc, "type")
        coords_m = _member(doc, "coordinates")
        coords = None
        if coords_m is not None and coords_m[0] is not None:
            if not isinstance(coords_m[0], list):
                return bad
            coords = []
            for e in coords_m[0]:
                if e is None:
                    coords.append(0.0)
                elif _is_number(e) and not math.isinf(float(e)):
                    coords.append(float(e))
                else:
                    return bad
        props_m = _member(doc, "properties")
        props = None
        if props_m is not None and props_m[0] is not None:
            if not (isinstance(props_m[0], tuple) and props_m[0][0] == "object"):
                return bad
            props = props_m[0]
        out = {"parse_ok": True, "geo_type": geo_type, "coordinates": coords}
        for key, col in TEXT_PROPERTIES:
            out[col] = _text(props, key)
        for key, col in NUMBER_PROPERTIES:
            out[col] = _number(props, key)
        return out
    except (_Bad, ValueError, OverflowError, RecursionError):
        return bad


@F.pandas_udf(SIDECAR_TYPE)
def _decode(texts: pd.Series) -> pd.DataFrame:
    rows = [decode_document(t) for t in texts]
    return pd.DataFrame({c: pd.Series([r.get(c) for r in rows], dtype=object)
                         for c in SIDECAR_TYPE.fieldNames()})


def decode_sidecar(content: Column) -> Column:
    """Struct with ``parse_ok`` and the decoded point and properties.

    ``coordinates`` keeps every element in order (null when the key is
    missing or JSON null).  When ``parse_ok`` is false every other field is
    null.  A document that is not exactly one JSON object (trailing text,
    ``NaN`` literals) or that holds a number beyond a double under a known key
    does not decode.
    """
    return _decode(content)

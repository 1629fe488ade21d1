"""raw_data blobs: JSON objects or Python dict literals, parsed to a string map.

Blobs are parsed by Spark's JSON reader into ``map<string,string>``: strings come
back unquoted, numbers in their JSON text, booleans as 'true'/'false', nested
lists and objects as JSON text and JSON null as null. The reader takes JSON only.
Blobs it rejects that still look like a dict (Python literals, with single quotes or
True, False and None) go to a vectorized Python helper that turns a dict literal into
JSON; everything else (lists, junk, mixtures of the two, '', null) is an empty blob
and never an error.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, functions as F
from pyspark.sql import types as T

BLOB_MAP = T.MapType(T.StringType(), T.StringType())
# Strict JSON: double quotes only, no NaN or Infinity tokens.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _make_literal_udf():
    """Builds the Arrow-batched literal-to-JSON UDF.

    The conversion is a nested function so that it ships to Python workers by
    value and needs nothing but the standard library there.
    """

    def literal_to_json_text(text):
        import ast
        import json

        if not isinstance(text, str):
            return None
        try:
            value = ast.literal_eval(text.strip())
        except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
            return None
        if not isinstance(value, dict):
            return None
        try:
            return json.dumps(value, allow_nan=False)
        except (TypeError, ValueError):
            return None

    def convert(texts: pd.Series) -> pd.Series:
        return pd.Series([literal_to_json_text(t) for t in texts], dtype=object)

    return literal_to_json_text, F.pandas_udf(convert, T.StringType())


literal_to_json_text, literal_dict_to_json = _make_literal_udf()


def looks_like_dict(col: Column | str) -> Column:
    """True if the first character after white space opens a dict."""
    return F.rlike(_c(col), F.lit(r"^\s*\{"))


def strict_json_object(col: Column | str) -> Column:
    """The blob as a map when it is one JSON object and nothing else, else null.

    The reader ignores what follows an object, so the text is read as the first of two
    list items: with anything else after the object, the list is broken or has another length.
    """
    listed = F.from_json(F.concat(F.lit("["), _c(col), F.lit(", {}]")), T.ArrayType(BLOB_MAP), STRICT_JSON)
    return F.when(F.size(listed) == 2, F.get(listed, F.lit(0)))


def recovered_literal_json(col: Column | str) -> Column:
    """JSON text for blobs that are not JSON objects but are Python dict literals."""
    c = _c(col)
    candidate = F.when(strict_json_object(c).isNull() & looks_like_dict(c), c)
    return literal_dict_to_json(candidate)


def parse_raw_data(col: Column | str) -> Column:
    """Parses a blob to ``map<string,string>``; unparseable input gives null (no keys)."""
    return F.coalesce(strict_json_object(col), F.from_json(recovered_literal_json(col), BLOB_MAP))


def blob_value(blob: Column | str, key: str) -> Column:
    """Value of a top-level key, null when the key or the blob is absent."""
    return F.try_element_at(_c(blob), F.lit(key))


def blob_has_key(blob: Column | str, key: str) -> Column:
    return F.coalesce(F.map_contains_key(_c(blob), F.lit(key)), F.lit(False))

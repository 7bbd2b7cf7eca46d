"""Raw candle fields of posted JSON bodies.

Posted bodies keep numbers as the client wrote them (`0.000280671`, `1.50`),
and Spark's JSON reader rewrites numbers it copies into text columns
(`2.80671E-4`). This Arrow-batched helper returns each field's JSON token
text unchanged; all further typing and checks are Spark expressions.
"""

from __future__ import annotations

import json
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from marketbars.schemas import WIRE_FIELDS

# Ship this module's code with the tasks, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Options under which Spark reads the same JSON as the helper here: quotes are double.
STRICT = {"allowSingleQuotes": "false"}

PARSED_AT_ONCE = 1 << 20  # characters

CANDLE_TEXT = T.StructType([T.StructField(f, T.StringType()) for f in WIRE_FIELDS])


def _token(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"))


def _raw(text: str) -> str:
    return text


def _load(body):
    if body is None:
        return None
    try:
        return json.loads(body, parse_float=_raw, parse_int=_raw, parse_constant=_raw)
    except (ValueError, RecursionError):
        return None


def _fields(element) -> dict | None:
    """The seven wire fields of one candle object as token text."""
    if not isinstance(element, dict):
        return {f: None for f in WIRE_FIELDS}
    out = {}
    for f in WIRE_FIELDS:
        v = element.get(f)
        # Numbers come back as their raw text; strings are JSON strings.
        text = v if isinstance(v, str) or v is None else _token(v)
        # A lone half of a surrogate pair is no character and cannot be sent on.
        out[f] = text and text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    return out


def _items(body: str | None, key: str | None, last: int | None = None) -> list[dict | None] | None:
    """The wire fields of each candle under `key`, or of the body itself without a key.

    With `last`, all but that many at the end are None.
    """
    doc = _load(body)
    if not isinstance(doc, dict):
        return None
    items = doc.get(key) if key else [doc]
    if not isinstance(items, list):
        return None
    skipped = 0 if last is None else max(0, len(items) - last)
    return [None] * skipped + [_fields(e) for e in items[skipped:]]


@arrow_udf(T.ArrayType(CANDLE_TEXT))
def _list_fields(body: pa.Array, key: pa.Array, last: pa.Array = None) -> pa.Array:
    # Parsed candles take many times the room of their text, so only a few bodies are held as objects at a time.
    kind = pa.list_(pa.struct([(f, pa.string()) for f in WIRE_FIELDS]))
    done, some, size = [], [], 0
    for b, k, n in zip(body, key, pa.nulls(len(body)) if last is None else last):
        text = b.as_py()
        some.append(_items(text, k.as_py(), n.as_py()))
        size += len(text or "")
        if size > PARSED_AT_ONCE:
            done.append(pa.array(some, kind))
            some, size = [], 0
    return pa.concat_arrays([*done, pa.array(some, kind)])


def is_object(text: Column) -> Column:
    """Whether `text` is one object in braces with nothing after it, given
    that Spark's JSON reader accepts what it starts with.

    The reader ignores whatever follows a value. So a text with a closing
    brace before its end is read once more inside an outer object, whose
    last field is then only found if the text was one whole value. That
    field holds the text's own hash, which the text cannot hold itself.
    """
    trimmed = F.btrim(text, F.lit(" \t\r\n"))
    mark = F.xxhash64(text).cast("string")
    outer = F.concat(F.lit('{"value":'), trimmed, F.lit(',"mark":"'), mark, F.lit('"}'))
    whole = F.from_json(outer, "mark string", STRICT)["mark"].eqNullSafe(mark)
    flat = F.instr(trimmed, "}") == F.length(trimmed)
    return trimmed.startswith("{") & trimmed.endswith("}") & (flat | whole)


def candle_list(body: Column, key: str | Column, last: int | None = None) -> Column:
    """`array<struct<seven string fields>>` of the list under `key`.

    NULL when the body is not a JSON object or holds no list under `key`.
    Elements that are not objects give a struct of NULLs. With `last`, only
    that many elements at the end are read; those before them are NULL.
    """
    return _list_fields(body, F.lit(key) if isinstance(key, str) else key, F.lit(last).cast("int"))

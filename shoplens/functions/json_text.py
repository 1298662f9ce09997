"""Strict JSON text validation (RFC 8259).

Spark's ``try_parse_json`` ignores text after the first value and rejects
duplicate object keys, so it cannot decide validity on its own. The check
runs Python's strict parser in an Arrow-batched pandas UDF, with constants
such as ``NaN`` refused. Callers skip the common ``'{}'`` and NULL values on
the JVM side first, so only non-trivial texts cross into Python.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BooleanType


def _refuse_constant(name):
    raise ValueError(name)


# Numbers stay text, so none is too long to parse.
_DECODER = json.JSONDecoder(parse_constant=_refuse_constant, parse_int=str, parse_float=str)
_STRING_OR_BRACKET = re.compile(r'"(?:[^"\\]|\\.)*"|[\[\]{}]', re.DOTALL)


def is_json_text(text: str) -> bool:
    try:
        _DECODER.decode(text)
    except ValueError:
        return False
    except RecursionError:
        return _is_deep_json(text)
    return True


def _is_deep_json(text: str) -> bool:
    """Checks containers from the inside out, each one with a plain value in
    place of those it holds, so nesting of any depth is no recursion."""
    open_parts, done = [[]], 0
    for found in _STRING_OR_BRACKET.finditer(text):
        mark = found[0]
        if mark[0] == '"':
            continue
        open_parts[-1].append(text[done : found.start()])
        done = found.end()
        if mark in "[{":
            open_parts.append([mark])
            continue
        container = "".join(open_parts.pop()) + mark
        if not open_parts or not is_json_text(container):
            return False
        open_parts[-1].append(" 0 ")
    open_parts[-1].append(text[done:])
    return len(open_parts) == 1 and is_json_text("".join(open_parts[0]))


@pandas_udf(BooleanType())
def _valid_json_batch(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: None if t is None else is_json_text(t)).astype("boolean")


def valid_json(text: Column) -> Column:
    """True when the text is one JSON value with only white space around it;
    NULL for NULL text."""
    return F.when(text.isNull(), F.lit(None).cast("boolean")).when(text == "{}", F.lit(True)).otherwise(
        # Also evaluated where the cases above hold: there it gets NULL and does nothing.
        _valid_json_batch(F.nullif(text, F.lit("{}")))
    )


def invalid_json_rows(df, column: str):
    """Rows whose non-NULL ``column`` is not valid JSON text."""
    c = F.col(column)
    candidates = df.where(c.isNotNull() & (c != "{}"))
    return candidates.where(~_valid_json_batch(c))

"""Parsing saved URL lists: JSON arrays of ``{"scrap_url": ...}`` objects.

A body that fails to parse is retried once with every single quote turned into a
double quote (lists saved from Python reprs). A body that is NULL, empty, still
unparseable or not an array is corrupt. Each element that is an object with a
string ``scrap_url`` gives one (pos, scrap_url); other elements give nothing.
The per-body work is one ``json.loads`` in a helper that gets a hundred bodies at a
time, not an Arrow batch of thousands; exploding the result into rows is Spark's.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARSED_TYPE = T.StructType([
    T.StructField("corrupt", T.BooleanType()),
    T.StructField("urls", T.ArrayType(T.StructType([
        T.StructField("pos", T.IntegerType()),
        T.StructField("scrap_url", T.StringType()),
    ]))),
])


def parse_body(body: str | None) -> tuple[bool, list[dict]]:
    if body is None or body == "":
        return True, []
    try:
        value = json.loads(body)
    except ValueError:
        try:
            value = json.loads(body.replace("'", '"'))
        except ValueError:
            return True, []
    if not isinstance(value, list):
        return True, []
    found = [{"pos": i, "scrap_url": item["scrap_url"]} for i, item in enumerate(value)
             if isinstance(item, dict) and isinstance(item.get("scrap_url"), str)]
    return False, found


def parse_url_list(body: Column | str) -> Column:
    """struct<corrupt boolean, urls array<struct<pos int, scrap_url string>>>."""
    return F.udf(parse_body, PARSED_TYPE, useArrow=False)(body)

"""Which fields landed documents hold, with which JSON types and since when."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SHAPE_TYPE = T.ArrayType(T.StructType([T.StructField("path", T.StringType()),
                                       T.StructField("json_type", T.StringType())]))
_TYPE_NAMES = {tuple: "object", list: "array", str: "string", int: "number", float: "number",
               bool: "boolean", type(None): "null"}


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


# An object becomes a tuple of its (name, value) pairs, which keeps repeated names apart.
_DECODER = json.JSONDecoder(object_pairs_hook=tuple, parse_int=float, parse_constant=_refuse)


def document_shape(body: str | None) -> list[tuple[str, str]] | None:
    """The different (path, type) of all values in a JSON object, in order.

    None for anything but one complete JSON object."""
    try:
        root = _DECODER.decode(body or "")
    except (ValueError, RecursionError):
        return None
    if not isinstance(root, tuple):
        return None
    found, containers = set(), [(None, root)]
    while containers:
        path, value = containers.pop()
        if isinstance(value, tuple):
            start = "" if path is None else f"{path}."
            children = [(start + name, child) for name, child in value]
        else:
            children = [(f"{path}[]", child) for child in value]
        found.update((p, _TYPE_NAMES[type(child)]) for p, child in children)
        containers += [c for c in children if isinstance(c[1], (tuple, list))]
    return sorted(found)


@F.arrow_udf(returnType=SHAPE_TYPE)
def document_shapes(bodies: pa.Array) -> pa.Array:
    """:func:`document_shape` of each body."""
    kind = pa.list_(pa.struct([("path", pa.string()), ("json_type", pa.string())]))
    return pa.array([document_shape(b.as_py()) for b in bodies], kind)


# Filters on the result would otherwise be copied below it, and walk each body again.
document_shapes = document_shapes.asNondeterministic()


def document_field_profile(payloads: DataFrame) -> DataFrame:
    """One row per field path and JSON type found in the bodies of ``payloads``.

    A path names the fields from the root, joined by ``.``, with ``[]`` after an
    array for its elements. No schema is assumed. Bodies that are not one
    complete JSON object are left out.

    Each body is walked once, in its own task. Documents written by the same
    version of the source mostly have the same shape, so they are counted by
    shape, combined map-side, before shapes are split into fields: the shuffles
    carry shapes, not documents or values.

    Columns: path, json_type, documents (how many hold such a value),
    first_landed_at, last_landed_at.
    """
    shapes = payloads.select("landed_at", document_shapes("payload").alias("shape"))
    counted = shapes.groupBy("shape").agg(
        F.count(F.lit(1)).alias("documents"), F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"))
    fields = counted.select(F.explode("shape").alias("field"), "documents", "first_landed_at",
                            "last_landed_at")
    return fields.groupBy("field.path", "field.json_type").agg(
        F.sum("documents").alias("documents"), F.min("first_landed_at").alias("first_landed_at"),
        F.max("last_landed_at").alias("last_landed_at"))

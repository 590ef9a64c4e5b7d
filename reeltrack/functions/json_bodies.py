"""Typed reading of JSON response bodies with explicit schemas.

Bodies are parsed on the executors with ``from_json`` (JVM-side, no Python). Only the
known fields are read; extra fields are ignored and a field of the wrong type is null
(for example a quoted or fractional number where an integer is expected).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DETAIL_BODY_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("budget", T.LongType()),
    T.StructField("revenue", T.LongType()),
    T.StructField("runtime", T.LongType()),
])

# Text fields are read as variants, which keep the type that was sent.
_PERSON_FIELDS = [
    T.StructField("id", T.LongType()),
    T.StructField("name", T.VariantType()),
    T.StructField("known_for_department", T.VariantType()),
    T.StructField("gender", T.LongType()),
    T.StructField("popularity", T.DoubleType()),
    T.StructField("profile_path", T.VariantType()),
    T.StructField("credit_id", T.VariantType()),
]

CAST_ENTRY = T.StructType(_PERSON_FIELDS + [
    T.StructField("character", T.VariantType()),
    T.StructField("order", T.LongType()),
])

CREW_ENTRY = T.StructType(_PERSON_FIELDS + [
    T.StructField("department", T.VariantType()),
    T.StructField("job", T.VariantType()),
])

CREDIT_BODY_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("cast", T.ArrayType(CAST_ENTRY)),
    T.StructField("crew", T.ArrayType(CREW_ENTRY)),
])


def is_json_object(body: Column) -> Column:
    """True when the text is exactly one JSON object, which may repeat a key; false for null, empty,
    truncated text, HTML, arrays, scalars, single quotes and anything after the object."""
    # Read as the first of two elements, the text can't hold anything after its object. One field is
    # wanted, as Spark reads objects to their end only then.
    read = F.from_json(F.concat(F.lit("["), body, F.lit(", {}]")), "array<struct<` `: int>>",
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.coalesce(F.ltrim(body, F.lit(" \t\r\n")).startswith("{") & (F.size(read) == 2), F.lit(False))


def _text(value: Column) -> Column:
    """The value if it was sent as text, else null."""
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(value, "$", "string"))


def parse_detail_body(body: Column) -> Column:
    """Struct ``<id, budget, revenue, runtime>`` of integer fields."""
    return F.from_json(body, DETAIL_BODY_SCHEMA)


def parse_credit_body(body: Column) -> Column:
    """Struct ``<id, cast, crew>`` with typed cast and crew entries."""
    return F.from_json(body, CREDIT_BODY_SCHEMA)


def parse_credited_ids(body: Column) -> Column:
    """Struct ``<cast, crew>`` that has only the person ids of the entries."""
    return F.from_json(body, "`cast` array<struct<id: bigint>>, crew array<struct<id: bigint>>")


def _entry(section: str, order: int, e: Column, i: Column) -> Column:
    is_cast = section == "cast"
    return F.struct(
        F.lit(section).alias("section"),
        F.lit(order).alias("section_order"),
        i.cast("int").alias("entry_pos"),
        e["id"].alias("person_id"),
        _text(e["name"]).alias("name"),
        _text(e["known_for_department"]).alias("known_for_department"),
        e["gender"].alias("gender"),
        e["popularity"].alias("popularity"),
        _text(e["profile_path"]).alias("profile_path"),
        _text(e["credit_id"]).alias("credit_id"),
        (_text(e["character"]) if is_cast else F.lit(None).cast("string")).alias("character"),
        (e["order"] if is_cast else F.lit(None).cast("bigint")).alias("cast_order"),
        (F.lit(None).cast("string") if is_cast else _text(e["department"])).alias("department"),
        (F.lit(None).cast("string") if is_cast else _text(e["job"])).alias("job"),
    )


def credit_entries(parsed: Column) -> Column:
    """One array holding the cast entries, then the crew entries, each tagged with its
    section ('cast' before 'crew') and position in its own array.

    A missing or null array contributes nothing. ``inline`` of the result gives one row
    per entry in a single generator, so cast and crew need no union.
    """
    cast = F.transform(F.coalesce(parsed["cast"], F.array().cast(T.ArrayType(CAST_ENTRY))),
                       lambda e, i: _entry("cast", 0, e, i))
    crew = F.transform(F.coalesce(parsed["crew"], F.array().cast(T.ArrayType(CREW_ENTRY))),
                       lambda e, i: _entry("crew", 1, e, i))
    return F.concat(cast, crew)

"""Declared schemas and typed access to the JSON held in raw text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The declared schema of a landed raw film line. Integral fields keep the
# integer part of a number written with a fraction (79.9 gives 79).
RAW_FILM_SCHEMA = T.StructType(
    [
        T.StructField("Ano", T.LongType()),
        T.StructField("Genre_ID", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("popularity", T.DoubleType()),
        T.StructField("vote_average", T.DoubleType()),
        T.StructField("vote_count", T.LongType()),
        T.StructField("adult", T.BooleanType()),
        T.StructField("budget", T.LongType()),
        T.StructField("imdb_id", T.StringType()),
        T.StructField("runtime", T.LongType()),
        T.StructField("revenue", T.LongType()),
    ]
)

# Variant type names that count as a JSON number.
_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _json_kind(dt: T.DataType) -> str:
    if isinstance(dt, (T.LongType, T.IntegerType, T.DoubleType)):
        return "number"
    if isinstance(dt, T.BooleanType):
        return "boolean"
    return "string"


def _field_type(v: Column, name: str) -> Column:
    """Variant type name of a field; null when the key is missing."""
    return F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))


def _type_ok(t: Column, kind: str) -> Column:
    if kind == "number":
        ok = t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")
    elif kind == "boolean":
        ok = t == F.lit("BOOLEAN")
    else:
        ok = t == F.lit("STRING")
    return t.isNull() | (t == F.lit("VOID")) | ok


def film_line_struct(line: str | Column, v: Column, schema: T.StructType = RAW_FILM_SCHEMA) -> Column:
    """Typed fields of one raw film line: ``struct(reason, <schema fields>)``.

    ``v`` is the line parsed once with ``try_parse_json`` (see
    :func:`parsed_once`). ``reason`` is ``'not_json'`` when the text is not
    one complete JSON object, ``'bad_type'`` when a present, non-null field
    has the wrong JSON type for its declared type, and null for a readable
    line. Missing keys and JSON nulls give null fields; keys beyond the
    schema are ignored.
    """
    line = F.col(line) if isinstance(line, str) else line
    is_object = v.isNotNull() & line.rlike(r"^\s*\{")
    all_ok = F.lit(True)
    for f in schema.fields:
        all_ok = all_ok & _type_ok(_field_type(v, f.name), _json_kind(f.dataType))
    reason = F.when(~is_object, F.lit("not_json")).when(~all_ok, F.lit("bad_type"))
    fields = [F.try_variant_get(v, f"$.{f.name}", f.dataType.simpleString()).alias(f.name) for f in schema.fields]
    return F.struct(reason.alias("reason"), *fields)


def computed_once(df, name: str, expr: Column):
    """``df`` with column ``name`` = ``expr``, evaluated exactly once per row.

    The value sits behind a one-element generator, so the optimizer cannot
    inline a costly expression (a JSON parse) into each of the expressions or
    pushed-down filters that read it.
    """
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))


def parsed_once(df, line: str = "line", name: str = "v"):
    """``df`` with ``name`` = the line parsed as a variant, once per row.

    The parser ignores what follows the first value, so the line is parsed as the
    first of exactly two list elements; anything after it makes the result null."""
    pair = computed_once(df, "_pair", F.try_parse_json(F.concat(F.lit("["), F.col(line), F.lit(",0]"))))
    alone = (F.try_variant_get("_pair", "$[1]", "int") == 0) & F.try_variant_get("_pair", "$[2]", "variant").isNull()
    return computed_once(pair, name, F.when(alone, F.try_variant_get("_pair", "$[0]", "variant"))).drop("_pair")


# One element of a listing page's ``results``.
LISTING_RESULT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("popularity", T.DoubleType()),
        T.StructField("vote_average", T.DoubleType()),
        T.StructField("vote_count", T.LongType()),
        T.StructField("adult", T.BooleanType()),
    ]
)

# A listing page body; only the fields the jobs use are declared.
LISTING_BODY = T.StructType(
    [
        T.StructField("page", T.LongType()),
        T.StructField("results", T.ArrayType(LISTING_RESULT)),
        T.StructField("total_pages", T.LongType()),
    ]
)

# A detail body. Money and runtime are read as decimals so that ``94.0``
# keeps its integer part instead of turning null.
DETAIL_BODY = T.StructType(
    [
        T.StructField("budget", T.DecimalType(38, 6)),
        T.StructField("imdb_id", T.StringType()),
        T.StructField("runtime", T.DecimalType(38, 6)),
        T.StructField("revenue", T.DecimalType(38, 6)),
        T.StructField("title", T.StringType()),
        T.StructField("release_date", T.StringType()),
    ]
)


def listing_body(body: str | Column) -> Column:
    body = F.col(body) if isinstance(body, str) else body
    return F.from_json(body, LISTING_BODY)


def detail_fields(body: str | Column) -> Column:
    """``struct(budget, imdb_id, runtime, revenue, title, release_date)`` of a
    detail body. Callers read it through :func:`computed_once`."""
    body = F.col(body) if isinstance(body, str) else body
    return detail_columns(F.from_json(body, DETAIL_BODY))


def detail_columns(d: Column) -> Column:
    """Typed detail fields from a body parsed with ``DETAIL_BODY``."""
    return F.struct(
        d["budget"].cast("bigint").alias("budget"),
        d["imdb_id"].alias("imdb_id"),
        d["runtime"].cast("bigint").alias("runtime"),
        d["revenue"].cast("bigint").alias("revenue"),
        d["title"].alias("title"),
        d["release_date"].alias("release_date"),
    )

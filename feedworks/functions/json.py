"""JSON column expressions for payload text.

Rules implemented here:

* A value is a *JSON object* when it parses as exactly one object, with
  white space around it allowed, strings in double or single quotes, and no
  field name given twice, nested objects included.  Null, empty text, unquoted names, arrays, scalars,
  truncated text and non-JSON text are not objects.
* Typed field access keeps the JSON type: ``"1500"`` (a string) and ``1500``
  (a number) are told apart, which a plain ``from_json`` into a numeric
  field cannot do.  Fields are parsed into VARIANT, whose runtime type is
  then inspected.
* Rewriting an open payload (adding or overwriting a few fields) keeps every
  other field, nested or unknown, by round-tripping the object through
  ``map<string, variant>``.

All of it stays inside Spark's JVM expressions; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal number in text, optionally signed, with optional surrounding white
# space.  Group 1 is the number itself.
DECIMAL_TEXT = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_map(value: str | Column) -> Column:
    """A JSON object as ``map<string, variant>``, every field kept; null for any other text.

    One parse decides and reads: the text is read as the only element of a list,
    so anything before or after the object shows.  Names given twice stay in
    the map twice (see :func:`has_repeated_field`); raw control characters and
    names repeated in nested objects make the text unreadable.
    """
    listed = F.concat(F.lit("["), _col(value), F.lit("]"))
    parsed = F.from_json(listed, T.ArrayType(T.MapType(T.StringType(), T.VariantType())), {"allowNonNumericNumbers": "false"})
    # Bound once as a lambda variable, so that the parse isn't repeated for the test.
    return F.get(F.get(F.filter(F.array(parsed), lambda objects: F.size(objects) == 1), F.lit(0)), F.lit(0))


def has_repeated_field(parsed: Column) -> Column:
    """True when an object read with :func:`as_map` names some field more than once."""
    keys = F.map_keys(parsed)
    return F.size(keys) != F.size(F.array_distinct(keys))


def is_json_object(value: str | Column) -> Column:
    """True when ``value`` is one JSON object with no repeated field name.

    Never null: a null or empty value gives false.
    """
    return F.coalesce(F.get(F.transform(F.array(as_map(value)), lambda parsed: ~has_repeated_field(parsed)), F.lit(0)), F.lit(False))


def parse_fields(value: str | Column, variant_fields: Iterable[str] = (), text_fields: Iterable[str] = ()) -> Column:
    """Parse selected top-level fields of a JSON object into one struct.

    ``variant_fields`` keep their JSON type (inspect them with
    :func:`json_type`); ``text_fields`` are read as text: a string gives its
    content, any other value its JSON text, and JSON null gives null.  An
    absent field is null in both cases.  Only the named fields are
    materialised; the parser skips everything else.
    """
    fields = [T.StructField(n, T.VariantType()) for n in variant_fields]
    fields += [T.StructField(n, T.StringType()) for n in text_fields]
    return F.from_json(_col(value), T.StructType(fields))


def variant_type(v: Column) -> Column:
    """Runtime type name of a VARIANT field (``STRING``, ``BIGINT``, ``VOID`` ...).

    Compute it once per field in its own projection and pass it to the
    helpers below as ``t``; Spark keeps a projected column instead of
    re-evaluating it for every branch that reads it.
    """
    return F.schema_of_variant(v)


def _is_number(t: Column) -> Column:
    return (t == "BIGINT") | (t == "DOUBLE") | (t == "FLOAT") | t.startswith("DECIMAL")


def json_type(v: Column, t: Column | None = None) -> Column:
    """JSON type of a VARIANT field: string, number, boolean, null, object, array.

    Null when the field is absent.
    """
    t = variant_type(v) if t is None else t
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(t == "STRING", "string")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def variant_string(v: Column, t: Column | None = None) -> Column:
    """The content of a JSON string field, or null for any other type."""
    t = variant_type(v) if t is None else t
    return F.when(t == "STRING", F.variant_get(v, "$", "string"))


def variant_integer(v: Column, t: Column | None = None) -> Column:
    """A JSON integer field as BIGINT, or null for any other type (1.0 included)."""
    t = variant_type(v) if t is None else t
    return F.when(t == "BIGINT", F.try_variant_get(v, "$", "bigint"))


def finite(c: Column) -> Column:
    """True for a double that is neither NaN nor infinite (null stays null)."""
    return ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def numeric_value(v: Column, t: Column | None = None) -> Column:
    """A JSON number, or a string holding a decimal number, as DOUBLE.

    Strings may carry surrounding white space (``" 250 "`` gives 250.0).
    Anything else -- absent, null, boolean, other text, objects -- is null.
    Non-finite results (NaN, infinity) are returned as they are; callers that
    require finite values test them with :func:`finite`.
    """
    t = variant_type(v) if t is None else t
    as_text = F.variant_get(v, "$", "string")
    from_text = F.regexp_extract(as_text, DECIMAL_TEXT, 1).try_cast("double")
    return F.when(t == "STRING", F.when(as_text.rlike(DECIMAL_TEXT), from_text)).when(
        _is_number(t), F.try_variant_get(v, "$", "double")
    )


def whole_part(v: Column, t: Column | None = None) -> Column:
    """A JSON number or decimal string truncated toward zero to BIGINT.

    Truncation works on the decimal text, so ``1000.9999999999999999`` gives
    1000 even though it would round to 1001 as a double.  Absent, null,
    boolean and non-numeric values give null.
    """
    t = variant_type(v) if t is None else t
    is_num = _is_number(t)
    text = F.when(t == "STRING", F.variant_get(v, "$", "string")).when(is_num, F.to_json(v))
    number = F.regexp_extract(text, DECIMAL_TEXT, 1)
    int_part = F.regexp_extract(number, r"^([+-]?[0-9]*)", 1)
    from_decimal = F.when(int_part.rlike(r"[0-9]"), int_part.try_cast("bigint")).otherwise(F.lit(0).cast("bigint"))
    # Numbers printed in exponent form (very large or small doubles).
    from_double = F.try_variant_get(v, "$", "double").try_cast("bigint")
    return F.when(text.rlike(DECIMAL_TEXT), from_decimal).when(is_num, from_double)


# One string, and a list or object with what it holds, down to NESTED levels.
NESTED = 8
_STRING = r"""(?:"(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+')"""
_PLAIN = r"""[^\[\]{}"']++"""


def _nested(levels: int) -> str:
    inner = f"|{_nested(levels - 1)}" if levels > 1 else ""
    return rf"[\[{{](?:{_PLAIN}|{_STRING}{inner})*+[\]}}]"


def written_field(value: str | Column, name: str) -> Column:
    """The text of a top-level field as it stands in a JSON object; '' if it is not found.

    Strings and nested values are skipped whole, so the name is not looked for
    inside them.  Not found are names with escapes, and values nested deeper
    than :data:`NESTED`.
    """
    skipped = rf"(?:[^\[\]{{}}\"']|{_STRING}|{_nested(NESTED)})*?"
    key = rf"""["']{name}["']"""
    found = rf"(?s)\A\s*\{{{skipped}{key}\s*:\s*({_nested(NESTED)}|[^\s,}}\[{{\"']++)"
    return F.regexp_extract(_col(value), found, 1)


def optional_text(value: str | Column, parsed: Column, name: str, default: str = "") -> Column:
    """A field of any type as text: strings as given, other values as they are written.

    ``parsed`` is ``value`` read with :func:`as_map`.  Absent fields and JSON null
    give ``default``.  Parsers drop the zeros of ``1.10`` and the spaces of
    ``[1, 2]``, so such values, and only they, are cut from ``value``.
    """
    field = parsed[name]
    t = variant_type(field)
    same = (t == "STRING") | (t == "BOOLEAN") | ((t == "BIGINT") & (F.variant_get(field, "$", "string") != "0"))
    written = written_field(value, name)
    return (
        F.when(field.isNull() | (t == "VOID"), F.lit(default))
        .when(same, F.variant_get(field, "$", "string"))
        .otherwise(F.coalesce(F.nullif(written, F.lit("")), F.to_json(field)))
    )


def set_fields(value: str | Column, fields: Mapping[str, Column]) -> Column:
    """JSON text of ``value`` with ``fields`` added or overwritten.

    Every other field keeps its value, nested and unknown ones included.
    Field order of the result is not significant; single-quoted input comes
    out in standard double-quoted JSON.
    """
    return set_map_fields(as_map(value), fields)


def set_map_fields(parsed: Column, fields: Mapping[str, Column]) -> Column:
    """:func:`set_fields` on an object already parsed with :func:`as_map`, so
    several rewrites of one payload share a single parse."""
    names = list(fields)
    kept = F.map_filter(parsed, lambda k, _v: ~k.isin(*names))
    pairs: list[Column] = []
    for name, col in fields.items():
        pairs += [F.lit(name), col.cast("variant")]
    return F.to_json(F.map_concat(kept, F.create_map(*pairs)))

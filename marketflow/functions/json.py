"""JSON decoding of record values.

Two decoders are used on purpose:

* ``from_json`` with a fixed, narrow schema for orders.  It is the cheapest
  path for the largest topic: the parser skips every field outside the schema.
  A JSON number read into a string field yields its text, and a field whose
  JSON type does not fit (``2.5`` or ``"7"`` for an int) becomes null while the
  other fields survive.
* ``try_parse_json`` (a ``VARIANT``) where the JSON type of a field matters,
  such as "the *string* field id" of a product, or the type inventory of a
  schemaless index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fixed schema of an order event: product id, units, event time in epoch seconds.
ORDER_SCHEMA = "productId string, quantity int, timestamp long"

# Parser options that keep from_json to strict JSON (no single quotes, NaN or
# Infinity literals); leading zeros and unquoted names are rejected by default.
STRICT_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# Leading JSON white space, then an opening brace.
_OBJECT_START = r"^[\t\n\r ]*\{"

# Texts that a string field may also hold because the JSON value was a boolean,
# an object or an array, or a number that the parser writes in its own way.
_DOUBTFUL_TEXT = r"^(true|false|[\[{].*|-?0|-?\d+\.\d+(E-?\d+)?|-?Infinity)$"

# The number of the last productId field, after fields that hold no object or array.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_NUMBER_PRODUCT = (
    r"(?s)^\s*\{(?:\s*" + _STRING + r"\s*:\s*(?:" + _STRING + r"|[^\s,\"{\[]++)\s*,)*"
    r'\s*"productId"\s*:\s*(-?[0-9][0-9.eE+-]*)'
)


# Field of the marker object that ends every wrapped value.
_END = "_end"


def _as_array_text(value: Column) -> Column:
    """The value in brackets, followed by a marker object.

    JSON parsers stop after the first complete value and ignore what follows,
    so ``{"a":1} x`` would pass as an object.  Here the value must be the
    first element and the marker the second and last one; text that closes the
    bracket early loses the marker.  The marker holds the value's hash, so a
    value cannot carry its own.
    """
    return F.concat(F.lit("["), value, F.lit(f',{{"{_END}":'), F.xxhash64(value).cast("string"), F.lit("}]"))


def _computed_once(df: DataFrame, expr: Column, name: str) -> DataFrame:
    """Adds ``name`` = ``expr`` as the output of a one-row generator.

    Catalyst pushes filters below projections by substituting the projected
    expression, so a filter on fields read from a parsed value would re-run
    the parser once per reference.  Filters are never pushed below a
    generator's output, so the parser runs exactly once per row.
    """
    return df.select("*", F.inline_outer(F.array(F.struct(expr.alias(name)))))


def with_order_fields(df: DataFrame, value_col: str = "value", object_col: str | None = None) -> DataFrame:
    """Adds ``productId``, ``quantity`` and ``timestamp`` decoded from an order value.

    Null, empty or invalid values (including arrays, scalars and text after
    the object) give nulls; field names match case-sensitively.  A productId
    that is a boolean, object or array is null.  The value is parsed once per
    row (see ``_computed_once``), and again only where the text of productId
    leaves its JSON type open.  ``object_col`` names a further column that
    tells whether the value is one valid JSON object.
    """
    value = F.col(value_col)
    schema = f"array<struct<{ORDER_SCHEMA}, {_END} bigint>>"
    parsed = F.from_json(_as_array_text(value), schema, STRICT_JSON_OPTIONS)
    step = _computed_once(df, parsed, "_order_array")
    is_object = F.coalesce(
        (F.size("_order_array") == 2)
        & (F.try_element_at("_order_array", F.lit(2))[_END] == F.xxhash64(value))
        & value.rlike(_OBJECT_START),
        F.lit(False),
    )
    one = F.when(is_object, F.try_element_at("_order_array", F.lit(1)))
    product = one["productId"]
    kind = variant_type(F.try_parse_json(value), "productId")
    as_written = F.coalesce(F.nullif(F.regexp_extract(value, _NUMBER_PRODUCT, 1), F.lit("")), product)
    exact = F.when(kind == "STRING", product).when(~kind.rlike("^(BOOLEAN|OBJECT|ARRAY)"), as_written)
    fields = [
        F.when(product.rlike(_DOUBTFUL_TEXT), exact).otherwise(product).alias("productId"),
        one["quantity"].alias("quantity"),
        one["timestamp"].alias("timestamp"),
    ]
    if object_col:
        fields.append(is_object.alias(object_col))
    return step.select(*df.columns, *fields)


def with_object(df: DataFrame, value_col: str = "value", out: str = "_obj") -> DataFrame:
    """Adds ``out``: the value as a VARIANT when it is exactly one valid JSON
    object, else null.  The text is parsed once per row; read fields from
    ``out`` with :func:`string_field` and :func:`number_field`."""
    value = F.col(value_col)
    step = _computed_once(df, F.try_parse_json(_as_array_text(value)), "_wrapped")
    whole = (F.try_variant_get(F.col("_wrapped"), f"$[1].{_END}", "bigint") == F.xxhash64(value)) & F.variant_get(
        F.col("_wrapped"), "$[2]", "variant"
    ).isNull()
    obj = F.when(value.rlike(_OBJECT_START) & whole, F.variant_get(F.col("_wrapped"), "$[0]", "variant"))
    return _computed_once(step, obj, out).drop("_wrapped")


def with_string_fields(df: DataFrame, fields: dict[str, str], value_col: str = "value") -> DataFrame:
    """Adds one column per ``{output name: JSON field}``: the field of the value's
    JSON object when it is a string, else null."""
    parsed = with_object(df, value_col, "_obj")
    return parsed.select(*df.columns, *[string_field(F.col("_obj"), f).alias(name) for name, f in fields.items()])


def variant_type(v: Column, field: str) -> Column:
    """JSON type name of a top-level field of a VARIANT object, null if absent."""
    return F.schema_of_variant(F.variant_get(v, f"$.{field}", "variant"))


def string_field(v: Column, field: str) -> Column:
    """A top-level field of a VARIANT object when it is a JSON string, else null.

    Escapes are decoded; numbers, booleans and nested values give null.
    """
    return F.when(
        variant_type(v, field) == F.lit("STRING"),
        F.variant_get(v, f"$.{field}", "string"),
    )


def number_field(v: Column, field: str, decimal_type: str) -> Column:
    """A top-level field when it is a JSON number, as ``decimal_type``; null
    when it is missing, not a number, or does not fit the type."""
    t = variant_type(v, field)
    is_number = t.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)")
    return F.when(is_number, F.try_variant_get(v, f"$.{field}", decimal_type))


def json_type_name(variant_type_name: Column, text: Column) -> Column:
    """Map a VARIANT type name to the index's JSON type vocabulary:
    string, integer, decimal, boolean, null, object, array.

    Numbers beyond 64 bits are told apart by ``text``, the value as a string
    field of ``from_json`` gives it: whole numbers have digits alone."""
    t = variant_type_name
    return (
        F.when(t == "STRING", "string")
        .when(t.rlike(r"^(TINYINT|SMALLINT|INT|BIGINT)$"), "integer")
        .when(t.rlike(r"^(DECIMAL\((19|[23]\d),0\)|FLOAT|DOUBLE)"), F.when(text.rlike(r"^-?\d+$"), "integer").otherwise("decimal"))
        .when(t.startswith("DECIMAL"), "decimal")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .otherwise(F.lower(t))
    )

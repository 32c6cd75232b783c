"""Expressions that read the JSON payload of a topic record.

All of them are built-in Spark expressions, so decoding stays in the JVM and
costs one JSON parse per record. A payload goes through three steps:

1. ``payload_text``: the bytes as UTF-8 text, null when they are not valid.
2. ``strict_json``: the text as one strict JSON value (a VARIANT), null when
   it is not JSON, has a byte-order mark, single quotes or trailing text.
3. ``message_fields``: the three transaction fields of a JSON object, matched
   by exact, case-sensitive name, each still a VARIANT so that a JSON null
   (a variant null) stays distinct from a missing field (SQL NULL).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The fields a transaction message carries.
FIELD_STRUCT = "struct<user variant, amount variant, source variant>"

#: White space between JSON tokens, in regular expressions.
_SPACE = r"[\x20\t\r\n]"

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def accept_repeated_keys(spark: SparkSession) -> None:
    """Read an object with a repeated key as valid JSON, whose last value counts.

    Spark rejects such objects unless the session says otherwise, so every operator that
    parses JSON calls this and doesn't depend on what ran before it.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body(value)``.

    The optimizer may copy an expression into every place that uses it (for
    example when it pushes a filter on a decoded field below a
    de-duplication). Expressions here use their inputs several times, so each
    one binds its input as the element of a one-element array: however often
    the whole expression is copied, each copy parses the payload once.
    """
    return F.transform(F.array(value), body)[0]


def payload_text(value: Column) -> Column:
    """UTF-8 text of a binary payload; null for null or invalid UTF-8 bytes."""
    return F.try_validate_utf8(value.cast("string"))


def wrapped_json(text: Column) -> Column:
    """Parse ``[text,0]``: the first step of ``strict_json``.

    ``try_parse_json`` already rejects byte-order marks, single quotes, NaN and
    truncated text, but it stops after the first value and ignores what
    follows. Inside an array with a trailing sentinel, trailing text becomes
    either a syntax error or an extra element before the sentinel. Text that
    closes the array itself, such as ``{},0] junk``, needs a ``]``; texts with
    one must be valid as a field of an object too, where that is an error.
    """
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit(',"z":0}')))
    whole = ~F.contains(text, F.lit("]")) | (F.try_variant_get(in_object, "$.z", "int") == 0)
    return F.when(whole, F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]"))))


def unwrap_json(wrapped: Column) -> Column:
    """Element 0 of a ``wrapped_json`` result when the text held exactly one value; else null."""
    whole = F.variant_get(wrapped, "$[2]", "variant").isNull() & (
        F.try_variant_get(wrapped, "$[1]", "int") == 0
    )
    return F.when(whole, F.variant_get(wrapped, "$[0]", "variant"))


def strict_json(text: Column) -> Column:
    """Parse ``text`` as exactly one JSON value; null when it is not."""
    return bind(wrapped_json(text), unwrap_json)


def message_fields(doc: Column) -> Column:
    """``struct<user, amount, source>`` of VARIANT fields; null unless ``doc`` is an object."""
    return F.try_variant_get(doc, "$", FIELD_STRUCT)


def variant_type(field: Column) -> Column:
    """Type name of a variant value (``BIGINT``, ``DECIMAL(4,1)``, ``STRING``, ``OBJECT<...>``, ...).

    Jobs that test a field's type several times compute this once in its own
    projection and pass it to the helpers below.
    """
    return F.schema_of_variant(field)


def is_integer_type(type_name: Column) -> Column:
    """True for a variant integer type (a JSON number with no fraction that fits 64 bits)."""
    return type_name.isin(*_INTEGER_TYPES)


def json_kind(field: Column, type_name: Column | None = None) -> Column:
    """Kind of a JSON field value.

    ``string``, ``integer`` (written without fraction or exponent),
    ``fraction`` (any other number; ``120.0`` included), ``boolean``, ``array``,
    ``object``, ``null``, or ``missing`` when the field is absent. The variant
    parser keeps integers that fit 64 bits as BIGINT, wider integers as
    DECIMAL(p,0) with p >= 19, fractions as DECIMAL with a shorter precision or
    a scale, and exponent forms as DOUBLE.
    """
    if type_name is None:
        return bind(field, lambda f: _json_kind(f, variant_type(f)))
    return _json_kind(field, type_name)


def _json_kind(field: Column, type_name: Column) -> Column:
    t = type_name
    decimal_precision = F.regexp_extract(t, r"^DECIMAL\((\d+),0\)$", 1)
    wide_integer = (decimal_precision != "") & (decimal_precision.cast("int") >= 19)
    return (
        F.when(field.isNull(), F.lit("missing"))
        .when(t == "VOID", F.lit("null"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(is_integer_type(t) | wide_integer, F.lit("integer"))
        .when(t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT"), F.lit("fraction"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .otherwise(F.lit("unknown"))
    )


def integer_value(field: Column, type_name: Column | None = None) -> Column:
    """A JSON integer that fits 64 bits as BIGINT; null for anything else."""
    if type_name is None:
        return bind(field, lambda f: integer_value(f, variant_type(f)))
    return F.when(is_integer_type(type_name), F.variant_get(field, "$", "bigint"))


def number_value(field: Column, type_name: Column | None = None) -> Column:
    """Any JSON number as DOUBLE; null for other kinds (strings are not read as numbers)."""
    if type_name is None:
        return bind(field, lambda f: number_value(f, variant_type(f)))
    t = type_name
    is_number = is_integer_type(t) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")
    return F.when(is_number, F.variant_get(field, "$", "double"))


def exceeds(field: Column, type_name: Column, threshold: int) -> Column:
    """Whether a JSON number is greater than ``threshold``, without rounding; null for other kinds.

    A decimal with as many digits before the point as the threshold has is compared as it
    is written. Longer ones are far from the threshold, and numbers with an exponent or
    over 38 digits are doubles anyway.
    """
    digits = len(str(abs(int(threshold))))
    exact = F.when(type_name.startswith("DECIMAL"), F.try_variant_get(field, "$", f"decimal(38,{38 - digits})"))
    return F.coalesce(exact > F.lit(Decimal(threshold)), number_value(field, type_name) > F.lit(threshold))


def is_fraction_type(type_name: Column) -> Column:
    """True for the variant types of numbers that aren't 64-bit integers."""
    return type_name.startswith("DECIMAL") | type_name.isin("DOUBLE", "FLOAT")


def written_number(field: Column, text: Column, name: str) -> Column:
    """A top-level number as its message writes it (``7.50``, ``1e3``), which parsing doesn't keep.

    The key's number in the text, where there is one. Where there are more, as in nested
    objects, the text's tokens are gone through and the last one of the outer object
    counts. The parsed value's own text when the key is written with escapes.
    """
    value = F.variant_get(field, "$", "double")
    pattern = F.lit(rf'"{name}"{_SPACE}*:{_SPACE}*(-?[0-9][0-9.eE+-]*)')

    def chosen(numbers: Column) -> Column:
        number = F.when(F.size(numbers) > 1, _outer_number(text, name)).otherwise(F.try_element_at(numbers, F.lit(1)))
        return F.when(number.try_cast("double") == value, number)

    return F.coalesce(bind(F.regexp_extract_all(text, pattern, F.lit(1)), chosen), F.variant_get(field, "$", "string"))


def _outer_number(text: Column, name: str) -> Column:
    """The last number that follows the key ``name`` in the outermost object of a JSON text."""
    # Strings, each with the number it is the key of, and brackets; nothing else tells the depth.
    token = F.lit(rf'"(?:[^"\\]++|\\.)*+"(?:{_SPACE}*+:{_SPACE}*+-?[0-9][0-9.eE+-]*+)?|[\[\]{{}}]')
    start = F.struct(F.lit(0).alias("depth"), F.lit(None).cast("string").alias("number"))

    def step(at: Column, found: Column) -> Column:
        deeper = F.when(found.isin("{", "["), 1).when(found.isin("}", "]"), -1).otherwise(0)
        own = (at["depth"] == 1) & found.startswith(f'"{name}"') & ~found.endswith('"')
        number = F.when(own, F.regexp_extract(found, r"([0-9.eE+-]+)\z", 1)).otherwise(at["number"])
        return F.struct((at["depth"] + deeper).alias("depth"), number.alias("number"))

    return F.aggregate(F.regexp_extract_all(text, token, F.lit(0)), start, step)["number"]


def string_or_number_text(field: Column, type_name: Column | None = None, text: Column | None = None,
                          name: str = "") -> Column:
    """A JSON string's exact text, or a number's text; null for other kinds.

    With the message ``text`` and the field's ``name``, fractions are as written.
    """
    if type_name is None:
        return bind(field, lambda f: bind(variant_type(f), lambda t: string_or_number_text(f, t, text, name)))
    t = type_name
    as_read = F.variant_get(field, "$", "string")
    fraction = as_read if text is None else written_number(field, text, name)
    return F.when((t == "STRING") | is_integer_type(t), as_read).when(is_fraction_type(t), fraction)


def string_value(field: Column) -> Column:
    """A JSON string's text; null for every other kind."""
    return bind(field, lambda f: F.when(variant_type(f) == "STRING", F.variant_get(f, "$", "string")))


def amount_or_zero(amount: Column) -> Column:
    """A missing amount adds nothing to a volume."""
    return F.coalesce(amount, F.lit(0))

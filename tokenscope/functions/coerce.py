"""Lenient numeric reads of JSON attribute values held as VARIANT.

Producers send measures as JSON strings, numbers or booleans, and sometimes as junk. The rules:

* integers: a string of optional white space, optional sign, decimal digits and optional white
  space is that integer; a JSON integer is itself; a JSON fraction is truncated toward zero;
  ``true`` is 1 and ``false`` 0; anything else, including values outside 64 bits, is null.
* doubles: a JSON number, or a string that reads as a decimal or exponent number once white space
  is trimmed; NaN and infinities are null.

Strings are matched against a pattern before casting, so ANSI mode never raises.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_TEXT = r"^\s*([+-]?[0-9]+)\s*$"
_DECIMAL_TEXT = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"
# Text that a JSON number or boolean and a JSON string can both decode to, with different
# meanings ("1.9" the string is unreadable, 1.9 the number reads as 1).
_AMBIGUOUS_TEXT = r"^(true|false|NaN|-?Infinity|-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?)$"
# Text of a value that may be an unset numeric zero or false rather than the string "0".
_MAYBE_UNSET_TEXT = r"^(false|-?0+(\.0+)?([eE][+-]?[0-9]+)?)$"


def _text(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def lenient_long(v: Column) -> Column:
    """Integer value of a VARIANT attribute, or null when it does not read as one."""
    text = _text(v)
    from_string = F.when(text.rlike(_INT_TEXT), F.regexp_extract(text, _INT_TEXT, 1).try_cast("bigint"))
    return F.when(F.schema_of_variant(v) == "STRING", from_string).otherwise(
        F.try_variant_get(v, "$", "bigint")
    )



def _is_unset(v: Column) -> Column:
    """True for an absent or null value, '', a numeric zero or false (the producer's 'unset')."""
    vtype = F.schema_of_variant(v)
    numeric = ~vtype.isin("STRING", "BOOLEAN", "VOID")
    return F.coalesce(
        v.isNull()
        | F.is_variant_null(v)
        | ((vtype == "STRING") & (_text(v) == ""))
        | (numeric & (F.try_variant_get(v, "$", "double") == 0))
        | ((vtype == "BOOLEAN") & ~F.try_variant_get(v, "$", "boolean")),
        F.lit(False),
    )


def prompt_length_from(primary: Column, fallback: Column) -> Column:
    """``prompt_length`` unless it is unset, else ``prompt.length``; both read as integers.

    '0' and 'abc' are set values, so they do not fall back (they give 0 and null).
    """
    return F.when(_is_unset(primary), lenient_long(fallback)).otherwise(lenient_long(primary))


# Fast paths over the text of a value (``from_json`` into ``map<string, string>``), which is what
# the vast majority of events carry. ``typed`` supplies the VARIANT of the same value, read again
# only for the rare texts whose meaning depends on the JSON type.


def long_from_text(text: Column, typed) -> Column:
    """``lenient_long`` from a value's text, consulting ``typed()`` only when the text is ambiguous."""
    from_digits = F.regexp_extract(text, _INT_TEXT, 1).try_cast("bigint")
    return F.when(text.rlike(_INT_TEXT), from_digits).when(text.rlike(_AMBIGUOUS_TEXT), lenient_long(typed()))


def double_from_text(text: Column) -> Column:
    """``lenient_double`` from a value's text; JSON numbers and numeric strings read alike."""
    value = F.when(text.rlike(_DECIMAL_TEXT), F.regexp_extract(text, _DECIMAL_TEXT, 1).try_cast("double"))
    finite = ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(finite, value)


def prompt_length_from_text(primary: Column, fallback: Column, typed_primary, typed_fallback) -> Column:
    """``prompt_length_from`` over value texts; the JSON type is consulted only for zero-like texts."""
    return (
        F.when(primary.rlike(_MAYBE_UNSET_TEXT), prompt_length_from(typed_primary(), typed_fallback()))
        .when(primary.isNull() | (primary == ""), long_from_text(fallback, typed_fallback))
        .otherwise(long_from_text(primary, typed_primary))
    )


_LARGEST, _SMALLEST = (1 << 63) - 1, -(1 << 63)


def bounded_plus(a: Column, b: Column) -> Column:
    """a + b; a sum outside 64 bits is the largest or smallest integer instead of an error."""
    return F.coalesce(F.try_add(a, b), F.when(a > 0, F.lit(_LARGEST)).when(a < 0, F.lit(_SMALLEST)))


def bounded_sum(name: str) -> Column:
    """Sum of an integer column, null without values; outside 64 bits as in ``bounded_plus``."""
    rough = F.sum(F.col(name).cast("double"))
    return F.coalesce(F.try_sum(name), F.when(rough > 0, F.lit(_LARGEST)).when(rough <= 0, F.lit(_SMALLEST)))

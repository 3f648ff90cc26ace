"""Strict parsing of typed fields from raw JSON text.

``extract_json_tokens`` splits a payload into one raw JSON token per field, preserving the
distinction between ``12`` and ``"12"``. Each field parser takes a token and returns the typed
value, or null if the field is missing or invalid.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    repeat,
    rtrim,
    struct,
    substr,
    to_json,
    transform,
    when,
    xxhash64,
)

from riskloom.functions import sql_text
from riskloom.functions.numeric import finite_or_null

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "_end_of_payload"

# From the end of the previous match, capture any non-number content, then the next JSON number
# that is not used as an object key.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)'
    r"((?>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?))(?!\s*+:)"
)
_NUMBER_PATTERN = r'^(-?[0-9][0-9.eE+-]*|"[+-]?[0-9]+(\.[0-9]+)?")\z'
_NUMBER_PARTS_PATTERN = r"([+-]?)([0-9]+)\.?([0-9]*)[eE]?([0-9+-]*)"

# Accepted boolean strings (case-insensitive).
TRUE_VALUES = ("true", "yes", "on", "t", "y", "1")
FALSE_VALUES = ("false", "no", "off", "f", "n", "0")


def extract_json_tokens(payload: Column, fields: Sequence[str]) -> Column:
    """Extract ``fields`` as a struct of JSON tokens, or null if the payload is not a single object.

    Numbers keep their original digits. Spark's parser would round them, so they are quoted and
    prefixed with a marker before parsing. The marker is the payload's own hash, so a payload
    cannot spoof it.
    """
    marker = xxhash64(payload).cast("string")
    replacement = concat(lit('$1"'), marker, lit('$2"'))
    marked_payload = regexp_replace(payload, lit(_NEXT_NUMBER_PATTERN), replacement)
    schema_ddl = ", ".join(f"{sql_text.name(field)} variant" for field in fields)

    def parse(text: Column) -> Column:
        values = from_json(text, schema_ddl, _STRICT_JSON_OPTIONS).alias("values")
        prefix = concat(lit('"'), marker).alias("prefix")
        return when(_is_single_json_object(text, marker), struct(values, prefix))

    def to_tokens(parsed: Column) -> Column:
        def strip_marker(token: Column) -> Column:
            digits = _strip_quotes(substr(token, length(parsed["prefix"]) + 1))
            return when(token.startswith(parsed["prefix"]), digits).otherwise(token)

        return transform(
            array(*(to_json(parsed["values"][f]) for f in fields)), strip_marker
        )

    def to_struct(tokens: Column) -> Column:
        return struct(*(tokens[i].alias(field) for i, field in enumerate(fields)))

    # Transform arrays of at most one element so that each step is evaluated only once.
    parsed_objects = array_compact(transform(array(marked_payload), parse))
    return get(transform(transform(parsed_objects, to_tokens), to_struct), 0)


def number(token: Column) -> Column:
    """Parse a JSON number or a quoted plain decimal as a finite double."""
    return when(
        token.rlike(_NUMBER_PATTERN),
        finite_or_null(_strip_quotes(token).try_cast("double")),
    )


def whole_number(token: Column) -> Column:
    """Parse an integral value that fits in 64 bits from its digits, without casting to double."""
    parts = (
        regexp_extract(token, _NUMBER_PARTS_PATTERN, group) for group in (1, 2, 3, 4)
    )
    sign, integer_part, fractional_part, exponent = parts
    digits = rtrim(concat(integer_part, fractional_part), lit("0"))
    power = when(exponent == "", 0).otherwise(exponent.try_cast("int")).cast("bigint")
    num_zeros = power + length(integer_part) - length(digits)
    integer_str = concat(sign, digits, repeat(lit("0"), num_zeros.cast("int")))
    value = when(digits == "", 0).when(
        num_zeros.between(0, 18), integer_str.try_cast("bigint")
    )
    return when(token.rlike(_NUMBER_PATTERN), coalesce(token.try_cast("bigint"), value))


def truth_value(token: Column) -> Column:
    """Parse a boolean from a JSON boolean, 1 or 0, or one of the accepted strings."""
    is_number = token.rlike("^[0-9-]")
    integer_str = when(is_number, whole_number(token).cast("string"))
    normalized = integer_str.otherwise(lower(_strip_quotes(token)))
    return when(normalized.isin(*TRUE_VALUES), True).when(
        normalized.isin(*FALSE_VALUES), False
    )


def choice(token: Column, options: Iterable[str]) -> Column:
    """Parse a JSON string that exactly matches one of ``options``."""
    return when(token.isin([f'"{option}"' for option in options]), _strip_quotes(token))


def _strip_quotes(token: Column) -> Column:
    return btrim(token, lit('"'))


def _is_single_json_object(text: Column, marker: Column) -> Column:
    """Return true if ``text`` is exactly one well-formed JSON object, otherwise false or null.

    ``from_json`` ignores content after the first value and recovers from errors inside requested
    fields. To detect both cases, append a sentinel object containing ``marker`` and request only
    the sentinel field.
    """
    json_array = concat(
        lit("["), text, lit(f',{{"{_END_SENTINEL}":"'), marker, lit('"}]')
    )
    parsed = from_json(
        json_array, f"array<struct<{_END_SENTINEL}: string>>", _STRICT_JSON_OPTIONS
    )
    return text.rlike(r"^\s*\{") & (get(parsed, 1)[_END_SENTINEL] == marker)

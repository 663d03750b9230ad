"""Strict JSON parsing, typed access and canonical serialization, built on Spark's VARIANT type.

Unlike a typed column, a VARIANT distinguishes a missing key (SQL null) from an explicit JSON ``null``.
All functions take and return Spark SQL expressions, so they also work inside lambda functions.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterable

from moonledger.functions.expressions import let, literal, lookup, is_in

_SENTINEL = f"seal_{secrets.token_hex(8)}"

# ``from_json`` options that raise its default limits of 20 million characters per string and 1,000 per number.
_UNLIMITED_LENGTH_OPTIONS = "'maxStringLen', '2147483647', 'maxNumLen', '2147483647'"
_STRICT_JSON_OPTIONS = f"map({_UNLIMITED_LENGTH_OPTIONS}, 'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"

# Remaining parser limits. The parser allows 1,000 nesting levels, of which the sentinel wrapper uses two.
MAX_DEPTH = 998
MAX_KEY_LENGTH = 50_000
MAX_BYTES = 128 << 20

# An unterminated string matches to the end of the input; otherwise each escaped quote would start a new search.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"?+'

# A VARIANT rounds integers of more than 38 digits, so they are encoded as strings with this prefix.
LONG_INTEGER_PREFIX = f"{_SENTINEL}:"
_OVERSIZED_NUMBER_PATTERN = (
    r"\d(?<![^-:,\[\s]\d)(?:\d{38}|[\d.]*+[eE]\+?\d{3,}+(?![^,\]}\s]))"
)
_RAW_TOKEN_PATTERN = rf'(?s){_STRING_PATTERN}|[-\d][-+.\deE]*+(?:\s*+:)?|[^-"\d]++|.'

# Spark sorts keys by UTF-16 code unit, which puts characters above U+FFFF before those in U+E000-U+FFFF.
_ASTRAL = r"[\x{10000}-\x{10FFFF}]"
_LATE_BASIC = r"[\x{E000}-\x{FFFF}]"

# Spark's number formatting depends on the input notation. This matches formats that may not be the shortest.
_LONG_NUMBER_PATTERN = r"\.(?:\d+E|0(?!\d)|0000|\d{16})"
_JSON_TOKEN_PATTERN = rf'{_STRING_PATTERN}|[-\d][-\d.E]*+|[^-"\d]++'

# Canonical JSON escapes control characters with lowercase hex digits, whereas Spark emits uppercase.
_CONTROL_ESCAPE_PREFIX = literal(r"\u00")
_ESCAPE_TOKEN_PATTERN = r"\\u....|\\.|[^\\]++"


def parse_json_strict(text: str, allow_overflow: bool = False) -> str:
    """Parse exactly one JSON value with finite numbers and no duplicate keys; return null for any other input.

    Spark's parser ignores trailing content after the first value. To detect it, the input is wrapped in an array
    with a random sentinel appended: the sentinel is the second element only if the input was a single value.
    Read the result with :func:`cast_parsed_value`.
    """
    wrapped = f"""concat('{{"{_SENTINEL}":[', {preprocess_json_numbers(text, allow_overflow)}, ',{{"{_SENTINEL}":{{}}}}]}}')"""
    return let(
        "sealed",
        f"from_json({wrapped}, '{_SENTINEL} variant', {_STRICT_JSON_OPTIONS}).{_SENTINEL}",
        f"IF(try_variant_get(sealed, '$[1].{_SENTINEL}', 'struct<>') IS NULL, NULL, sealed)",
    )


def exceeded_limit(text: str) -> str:
    """Describe the parser limit exceeded by input that :func:`parse_json_strict` rejected, or return null if none."""
    brackets = f"""regexp_replace({text}, {literal(rf'{_STRING_PATTERN}|[^"\[\]{{}}]++')}, '')"""
    depth = f"""aggregate(split({brackets}, ''), 0,
        (level, bracket) -> IF(level > {MAX_DEPTH}, level, level + IF(bracket IN ('[', '{{'), 1, -1)))"""
    keys = f"regexp_extract_all({text}, {literal(rf'({_STRING_PATTERN})\s*+:|{_STRING_PATTERN}')}, 1)"
    # VARIANT encoding adds at most 20 bytes per value over the JSON text.
    size_upper_bound = (
        f"octet_length({text}) + 20L * regexp_count({text}, {literal(r'[,\[{]')})"
    )
    return f"""CASE
        WHEN 21L * octet_length({text}) >= {MAX_BYTES} AND {size_upper_bound} >= {MAX_BYTES}
            THEN 'the limit of {MAX_BYTES >> 20} MB in parsed form'
        WHEN {depth} > {MAX_DEPTH} THEN 'the limit of {MAX_DEPTH} levels'
        WHEN exists({keys}, key -> length(key) > {MAX_KEY_LENGTH}) THEN 'the limit of {MAX_KEY_LENGTH} characters a key'
    END"""


def preprocess_json_numbers(text: str, allow_overflow: bool = False) -> str:
    """Encode long integers as prefixed strings and invalidate JSON containing a number that overflows a double.

    ``allow_overflow`` skips the overflow check. Only the rare inputs that may contain such numbers are tokenized.
    """
    overflow_clause = (
        ""
        if allow_overflow
        else "WHEN abs(try_cast(raw_token AS double)) = double('inf') THEN 'Infinity'"
    )
    rewritten_token = f"""CASE WHEN raw_token RLIKE {literal(r"^-?[1-9][0-9]{38,}\z")}
        THEN concat('"{LONG_INTEGER_PREFIX}', raw_token, '"') {overflow_clause} ELSE raw_token END"""
    tokens = f"transform(regexp_extract_all({text}, {literal(_RAW_TOKEN_PATTERN)}, 0), raw_token -> {rewritten_token})"
    return f"IF({text} RLIKE {literal(_OVERSIZED_NUMBER_PATTERN)}, array_join({tokens}, ''), {text})"


def extract_typed_fields(text: str, schema: str) -> str:
    """Extract top-level JSON fields of any length in one pass; fields that fail to parse are null."""
    return f"from_json({text}, {literal(schema)}, map({_UNLIMITED_LENGTH_OPTIONS}))"


def cast_parsed_value(parsed: str, kind: str, path: str = "") -> str:
    """Cast a :func:`parse_json_strict` result to the type ``kind``; parts that do not match become null."""
    return f"try_variant_get({parsed}, '$[0]{path}', {literal(kind)})"


def field(value: str, path: str, kind: str = "variant") -> str:
    """Extract an object field, returning null if it is missing or cannot be cast to ``kind``."""
    return f"try_variant_get({value}, '$.{path}', {literal(kind)})"


def rare_field(value: str, name: str, kind: str = "variant") -> str:
    """Extract a top-level field. Much faster than :func:`field` when the key is often missing."""
    return f"try_cast({value} AS struct<{name}: {kind}>).{name}"


def is_object(value: str) -> str:
    """Test for a JSON object."""
    return f"(try_cast({value} AS struct<>) IS NOT NULL)"


def is_empty_object(value: str) -> str:
    """Test for ``{}``."""
    return f"size(try_cast({value} AS map<string, struct<>>)) = 0"


def is_text(value: str) -> str:
    """Test for a JSON string."""
    return (
        f"(schema_of_variant({value}) <=> 'STRING' AND NOT {_is_long_integer(value)})"
    )


def json_type(value: str) -> str:
    """Return a value's JSON type name: null, boolean, number, string, array or object."""
    type_names = {
        "VOID": "null",
        "BOOLEAN": "boolean",
        "STRING": "string",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    type_expr = lookup(
        f"substring_index(schema_of_variant({value}), '<', 1)", type_names, "'number'"
    )
    return let(
        "kind",
        type_expr,
        f"IF(kind = 'string' AND {_is_long_integer(value)}, 'number', kind)",
    )


def as_text(value: str) -> str:
    """Return strings and nulls unchanged, and serialize other values as JSON."""
    return f"replace(CAST({value} AS string), '{LONG_INTEGER_PREFIX}')"


def as_integer(value: str) -> str:
    """Cast a JSON integer to bigint; fractions, booleans and numeric strings return null without coercion."""
    return f"IF(schema_of_variant({value}) = 'BIGINT', CAST({value} AS bigint), NULL)"


def as_number(value: str) -> str:
    """Cast a JSON number to double; return null for other types."""
    return f"""CASE schema_of_variant({value}) WHEN 'BOOLEAN' THEN NULL
        WHEN 'STRING' THEN try_cast(split_part(string({value}), '{LONG_INTEGER_PREFIX}', 2) AS double)
        ELSE try_cast({value} AS double) END"""


def as_boolean(value: str) -> str:
    """Cast JSON ``true`` or ``false`` to boolean; return null for other types."""
    return f"IF(schema_of_variant({value}) = 'BOOLEAN', CAST({value} AS boolean), NULL)"


def as_map(value: str) -> str:
    """Cast a JSON object to a map; return null for other types."""
    return f"try_cast({value} AS map<string, variant>)"


def drop_keys(map_expr: str, keys: Iterable[str]) -> str:
    """Remove the given keys from a map."""
    return f"map_filter({map_expr}, (field_name, field_value) -> NOT {is_in('field_name', keys)})"


def find_nested_keys(value: str, keys: Iterable[str]) -> str:
    """Return the ``keys`` present at any depth in a VARIANT. JSON embedded in strings is not searched."""
    present_keys = f"regexp_extract_all(to_json({value}), {literal(f'({_STRING_PATTERN}):|{_STRING_PATTERN}')}, 1)"
    search_keys = f"CAST(array({', '.join(map(literal, keys))}) AS array<string>)"
    return let(
        "held",
        present_keys,
        f"filter({search_keys}, key -> array_contains(held, to_json(CAST(key AS variant))))",
    )


def to_canonical_json(value: str) -> str:
    """Serialize a VARIANT or field map as compact JSON with sorted keys, unescaped Unicode and shortest-form numbers.

    Spark's output is almost always canonical already, so it is only tokenized and normalized when it might not be.
    """
    escape_tokens = f"regexp_extract_all(token, {literal(_ESCAPE_TOKEN_PATTERN)}, 0)"
    normalized_token = f"""CASE
        WHEN token RLIKE '^-?[0-9]+[.]' THEN {_format_double("double(token)")}
        WHEN startswith(token, '"{LONG_INTEGER_PREFIX}') THEN btrim({as_text("token")}, '"')
        WHEN contains(token, {_CONTROL_ESCAPE_PREFIX}) THEN
            array_join(transform({escape_tokens}, piece -> IF(startswith(piece, {_CONTROL_ESCAPE_PREFIX}), lower(piece), piece)), '')
        ELSE token END"""
    tokens = f"transform(regexp_extract_all(printed, {literal(_JSON_TOKEN_PATTERN)}, 0), token -> {normalized_token})"
    needs_normalization = f"""printed RLIKE {literal(_LONG_NUMBER_PATTERN)}
        OR contains(printed, {_CONTROL_ESCAPE_PREFIX}) OR contains(printed, '{LONG_INTEGER_PREFIX}')"""
    sorted_json = let(
        "unordered", f"to_json({value})", _sort_keys_by_code_point("unordered")
    )
    return let(
        "printed",
        sorted_json,
        f"IF({needs_normalization}, array_join({tokens}, ''), printed)",
    )


def extract_payload_fields(schema: str) -> str:
    """Extract top-level fields of a stored event's ``data_json`` in one pass; fields that fail to parse are null."""
    return extract_typed_fields("data_json", schema)


def _is_long_integer(value: str) -> str:
    return f"startswith(string({value}), '{LONG_INTEGER_PREFIX}')"


def _sort_keys_by_code_point(text: str) -> str:
    """Re-sort keys where UTF-16 and code point order may differ, temporarily prefixing astral characters with U+FFFF."""
    max_bmp_char = "\uffff"
    escaped = f"regexp_replace(replace({text}, '{max_bmp_char}', '{max_bmp_char} '), {literal(_ASTRAL)}, '{max_bmp_char}$0')"
    parsed = extract_typed_fields(
        f"""concat('{{"value":', {escaped}, '}}')""", "value variant"
    )
    unescaped = f"regexp_replace(to_json({parsed}.value), {literal(f'({max_bmp_char}) |{max_bmp_char}')}, '$1')"
    has_both_ranges = (
        f"{text} RLIKE {literal(_LATE_BASIC)} AND {text} RLIKE {literal(_ASTRAL)}"
    )
    has_high_bmp_lead_byte = (
        f"contains(binary({text}), X'EE') OR contains(binary({text}), X'EF')"
    )
    return f"IF(({has_high_bmp_lead_byte}) AND {has_both_ranges}, {unescaped}, {text})"


def _format_double(number: str) -> str:
    """Format a double in decimal notation for zero or magnitudes in [1e-4, 1e16), else like ``5e-05`` or ``1e+20``."""
    decimal_text = f"to_json(CAST(CAST({number} AS decimal(38, 21)) AS variant))"
    mantissa = f"regexp_replace(string({number}), '([.]0)?E.*', '')"
    exponent = f"int(substring_index(string({number}), 'E', -1))"
    return f"""IF({number} = 0 OR (abs({number}) >= 1e-4 AND abs({number}) < 1e16),
                  {decimal_text}, format_string('%se%+03d', {mantissa}, {exponent}))"""

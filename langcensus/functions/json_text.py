"""Strict parsing of JSON response bodies.

``from_json`` alone is too permissive for stored API responses. It parses an error object as a
single-record array, ignores trailing text, accepts single quotes, and round-trips numbers
through a double even when the schema declares them as strings.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    map_keys,
    md5,
    regexp_replace,
    size,
    try_parse_json,
    try_variant_get,
    when,
)

from langcensus.functions.columns import ColumnLike, as_column, let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# A quote after a letter or digit must be a closing quote, so this never matches inside a string.
_NUMBER_VALUE = r'"(?<=\w")[ \t\n\r]*:[ \t\n\r]*'
_NUMBER_VALUE += (
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?\d++)?|[eE][+-]?\d++)|-0(?![\d.]))"
)


def parse_json(body: ColumnLike, schema: str) -> Column:
    """Parse the document with ``schema``; return null if it is malformed or does not match the schema."""

    def parse_envelope(text: Column) -> Column:
        parsed = from_json(
            text,
            f"value map<string, array<{schema}>>, broken string",
            _STRICT_JSON_OPTIONS,
        )
        return let(
            parsed,
            lambda envelope: when(envelope["broken"].isNull(), envelope["value"]),
        )

    return _parse_with_sentinels(body, parse_envelope)


def parse_json_permissive(body: ColumnLike, schema: str) -> Column:
    """Like :func:`parse_json`, but set values that do not match the schema to null and keep the rest."""
    map_schema = f"map<string, array<{schema}>>"
    return _parse_with_sentinels(
        body, lambda text: try_variant_get(try_parse_json(text), "$.value", map_schema)
    )


def quote_float_literals(body: ColumnLike) -> Column:
    """Quote field values such as ``1.50`` and ``1e3`` so that parsing preserves their original text."""
    return regexp_replace(body, _NUMBER_VALUE, '":"$1"')


def _parse_with_sentinels(
    body: ColumnLike, parse_envelope: Callable[[Column], Column]
) -> Column:
    """Wrap the document between two sentinel keys to force the parser to consume all of it.

    The keys derive from the document's own hash, so it cannot close the envelope early and spoof the remainder.
    """

    def wrap_and_parse(text: Column, sentinel: Column) -> Column:
        envelope = concat(
            lit('{"value":{"'),
            sentinel,
            lit('":['),
            text,
            lit('],"'),
            sentinel,
            lit('.":[]}}'),
        )

        def unwrap(parsed: Column) -> Column:
            sentinels_match = map_keys(parsed) == array(
                sentinel, concat(sentinel, lit("."))
            )
            return when(
                sentinels_match & (size(parsed[sentinel]) == 1),
                get(parsed[sentinel], 0),
            )

        return let(parse_envelope(envelope), unwrap)

    return let(
        as_column(body),
        lambda text: let(md5(text), lambda sentinel: wrap_and_parse(text, sentinel)),
    )

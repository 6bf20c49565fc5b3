"""Strict parsers for individual CSV fields.

Spark's own casts are lenient: they accept ``1e3``, ``NaN`` and ``12d`` as numbers and ``2020`` as a
timestamp. In a trip file such values indicate corruption, so the format is validated first.
"""

from curbline.functions.sql import string

_INTEGER = r"-?[0-9]++"
_NUMBER = r"-?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
# Reject 309 or more integer digits, which can overflow to infinity when cast.
_FINITE = r"(?!-?0*+[0-9]{309})"
_TIMESTAMP = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_TYPE_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": _NUMBER,
    "timestamp_ntz": _TIMESTAMP,
}


def matches_type_format(field: str, data_type: str) -> str:
    """Check that the whole field matches the type's format, whether or not it is in range."""
    return _matches(field, _TYPE_PATTERNS[data_type])


def parse_field(field: str, data_type: str) -> str:
    """Parse the field as ``data_type``, or null if it is empty, malformed or out of range."""
    if data_type == "string":
        return f"nullif({field}, '')"
    pattern = _FINITE + _NUMBER if data_type == "double" else _TYPE_PATTERNS[data_type]
    return f"if({_matches(field, pattern)}, try_cast({field} AS {data_type}), NULL)"


def _matches(field: str, pattern: str) -> str:
    anchored_pattern = rf"\A{pattern}\z"
    return f"({field} RLIKE {string(anchored_pattern)})"

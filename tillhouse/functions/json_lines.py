"""Expressions for validating and parsing JSON Lines records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON = "map('allowSingleQuotes', 'false')"

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'


def json_object_sql(column: str) -> str:
    """Build SQL that returns ``column`` if it is exactly one complete JSON object, otherwise null.

    Spark's parser ignores anything after the first value. To detect trailing content, the line is
    wrapped in an array with its own hash as a sentinel, which must parse as the second and last
    element. A line cannot forge the sentinel, as it would have to contain its own hash.
    """
    sentinel = f"string(xxhash64({column}))"
    elements = f"from_json(concat('[', {column}, ',', {sentinel}, ']'), 'array<string>', {STRICT_JSON})"
    is_object = rf"startswith(ltrim(' \t', {column}), '\{{')"
    return f"if({is_object} AND slice({elements}, 2, 2) = array({sentinel}), {column}, NULL)"


def json_object_or_null(column: str) -> Column:
    return F.expr(json_object_sql(column))


def parse_tagged_fields(text: Column) -> Column:
    """Parse a JSON object's top-level fields into a string map, prefixing JSON strings with ``s``.

    This type tag distinguishes ``"1"`` from ``1``. Keys are tagged too.
    """
    return F.from_json(
        F.regexp_replace(text, _JSON_STRING, '"s$1"'), "map<string, string>"
    )


def strip_type_tag(string: Column) -> Column:
    return F.substr(string, F.lit(2))

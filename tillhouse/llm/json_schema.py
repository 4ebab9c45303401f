"""Validate JSON values against a JSON Schema using column expressions over Spark's variant type."""

import json
import operator
from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_LIMITS = {
    "minimum": operator.lt,
    "maximum": operator.gt,
    "exclusiveMinimum": operator.le,
    "exclusiveMaximum": operator.ge,
}
_VALIDATION_KEYWORDS = {
    *(
        "type",
        "enum",
        "const",
        "required",
        "properties",
        "additionalProperties",
        "items",
    ),
    *("minItems", "maxItems", "minLength", "maxLength", "pattern", *_NUMBER_LIMITS),
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}
# Regexes that identify each type from its canonical JSON text.
_TYPE_PATTERNS = {
    "object": r"^\{",
    "array": r"^\[",
    "string": '^"',
    "boolean": "^[tf]",
    "null": "^n",
    "number": r"^[-\d]",
}


def find_violations(
    value: Column, schema: Mapping, path: Column | None = None
) -> Column:
    """Return an array of messages like ``$.city: type``, one per violation in the variant ``value``.

    Unsupported keywords, such as ``anyOf``, raise ``ValueError`` instead of being ignored.
    """
    if unsupported := schema.keys() - _VALIDATION_KEYWORDS - _ANNOTATION_KEYWORDS:
        raise ValueError(
            f"Unsupported schema keywords: {', '.join(sorted(unsupported))}"
        )
    path = F.lit("$") if path is None else path
    messages = [
        F.when(violated, F.concat(path, F.lit(rule)))
        for rule, violated in _iter_rule_checks(value, schema)
    ]
    parts = [
        F.array_compact(F.array(messages).cast("array<string>")),
        *_iter_nested_violations(value, schema, path),
    ]
    return F.flatten(F.array_compact(F.array(parts)))


def _is_of_type(value: Column, type_name: str) -> Column:
    if type_name == "integer":
        return _is_of_type(value, "number") & (value.try_cast("double") % 1 == 0)
    return F.to_json(value).rlike(_TYPE_PATTERNS[type_name])


def _cast_to_map(value: Column) -> Column:
    return value.try_cast("map<string, variant>")


def _iter_rule_checks(value: Column, schema: Mapping) -> Iterator[tuple[str, Column]]:
    """Yield a message suffix and a violation condition for each top-level rule.

    The condition is null where the rule does not apply.
    """
    if "type" in schema:
        type_names = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield ": type", ~F.array_contains(
            F.array([_is_of_type(value, n) for n in type_names]), True
        )
    for keyword in sorted(schema.keys() & {"enum", "const"}):
        allowed = schema["enum"] if keyword == "enum" else [schema["const"]]
        canonical = [
            F.to_json(F.parse_json(F.lit(json.dumps(choice)))) for choice in allowed
        ]
        yield f": {keyword}", ~F.to_json(value).isin(canonical)
    for name in schema.get("required", ()):
        yield f".{name}: required", ~F.map_contains_key(_cast_to_map(value), name)

    text = F.when(_is_of_type(value, "string"), value.try_cast("string"))
    number = F.when(_is_of_type(value, "number"), value.try_cast("double"))
    if "pattern" in schema:
        yield ": pattern", ~text.rlike(schema["pattern"])
    for keyword, violates_limit in _NUMBER_LIMITS.items():
        if keyword in schema:
            yield f": {keyword}", violates_limit(number, schema[keyword])
    sizes = {
        "Length": F.length(text),
        "Items": F.array_size(value.try_cast("array<variant>")),
    }
    for suffix, size in sizes.items():
        if f"min{suffix}" in schema:
            yield f": min{suffix}", size < schema[f"min{suffix}"]
        if f"max{suffix}" in schema:
            yield f": max{suffix}", size > schema[f"max{suffix}"]


def _iter_nested_violations(
    value: Column, schema: Mapping, path: Column
) -> Iterator[Column]:
    """Yield arrays of violations in object fields and array items; null for other types."""
    properties = schema.get("properties", {})
    additional = schema.get("additionalProperties", True)

    def validate_field(field: Column) -> Column:
        field_path = F.concat(path, F.lit("."), field.key)
        if isinstance(additional, Mapping):
            violations = find_violations(field.value, additional, field_path)
        else:
            violations = F.when(
                F.lit(not additional),
                F.array(F.concat(field_path, F.lit(": unexpected"))),
            )
        for name, subschema in properties.items():
            property_violations = find_violations(field.value, subschema, field_path)
            violations = F.when(field.key == name, property_violations).otherwise(
                violations
            )
        return violations

    def validate_item(item: Column, index: Column) -> Column:
        return find_violations(
            item, schema["items"], F.format_string("%s[%d]", path, index)
        )

    if properties or additional is not True:
        yield F.flatten(
            F.array_compact(
                F.transform(F.map_entries(_cast_to_map(value)), validate_field)
            )
        )
    if "items" in schema:
        yield F.flatten(F.transform(value.try_cast("array<variant>"), validate_item))

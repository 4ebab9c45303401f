"""Partitions as people write them: ``year=2024,month=1`` or ``category='Toys, Games',region=NULL``.

In quotes, a backslash escapes the next character and all others belong to the value.
"""

import re
from collections.abc import Mapping

_SPEC_ENTRY_PATTERN = re.compile(
    r"""\s*(\w+)\s*=\s*(?:'((?:[^'\\]|\\.)*)'|"((?:[^"\\]|\\.)*)"|([^\s,'"]*))\s*(?:,(?!\Z)|\Z)""",
    re.DOTALL,
)


def parse_spec(text: str) -> dict[str, str | None]:
    """Parse a spec into values by column, or raise ``ValueError``. Unquoted ``NULL`` is ``None``."""
    spec, position = {}, 0
    while not spec or position < len(text):
        match = _SPEC_ENTRY_PATTERN.match(text, position)
        if not match or match[1].lower() in map(str.lower, spec):
            raise ValueError(
                f"{text!r} must set each partition column once, as in a=1,b='x'"
            )
        column, single_quoted, double_quoted, unquoted = match.groups()
        if unquoted is None:
            spec[column] = re.sub(
                r"(?s)\\(.)", r"\1", single_quoted or double_quoted or ""
            )
        else:
            spec[column] = None if unquoted == "NULL" else unquoted
        position = match.end()
    return spec


def format_spec(spec: Mapping[str, str | None]) -> str:
    """Format a partition spec as a string. This is the inverse of ``parse_spec``."""

    def format_value(value: str | None) -> str:
        return (
            "NULL" if value is None else "'" + re.sub(r"['\\]", r"\\\g<0>", value) + "'"
        )

    return ",".join(f"{column}={format_value(value)}" for column, value in spec.items())

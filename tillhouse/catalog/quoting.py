"""Validation and quoting for all identifiers and literals interpolated into SQL statements."""

import re

_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9_]*")

# The brace is escaped because Spark expands ${...} in statements, even inside quotes.
_LITERAL_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "{": r"\{"})


def validate_identifier(name: str) -> str:
    """Return ``name`` if it is an ASCII letter followed by letters, digits or underscores, or raise."""
    if not _IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(f"{name!r} is not a valid name")
    return name


def quote_identifier(name: str) -> str:
    """Validate and backtick-quote a column, database or ``database.table`` name."""
    return ".".join(f"`{validate_identifier(part)}`" for part in name.split("."))


def quote_literal(value: object) -> str:
    """Return ``value`` as an escaped SQL string literal, or ``NULL`` for ``None``."""
    return "NULL" if value is None else f"'{str(value).translate(_LITERAL_ESCAPES)}'"

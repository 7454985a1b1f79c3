"""Column names that hold any text."""

from __future__ import annotations


def quoted(name: str) -> str:
    """``name`` as Spark reads it, with dots and backticks as ordinary characters."""
    return "`" + name.replace("`", "``") + "`"

"""Convert Python values to SQL literals."""

from collections.abc import Iterable


def literal(value: str | int | float) -> str:
    """Format a value as a string, bigint or double literal.

    Strings are hex-encoded to prevent SQL injection and ``${...}`` variable substitution in values
    taken from the data.
    """
    if isinstance(value, str):
        return f"CAST(X'{value.encode().hex()}' AS string)"
    if isinstance(value, int):
        return f"{value}L"
    return f"CAST('{float(value)!r}' AS double)"


def literal_list(values: Iterable[str | int | float]) -> str:
    """Format values as comma-separated literals for use in ``array(...)`` or ``IN (...)``."""
    return ", ".join(literal(value) for value in values)

"""Clean and split string columns."""

import re

from reelgrade.functions.literals import literal

LIST_SEPARATOR = "|"
NO_BREAK_SPACE = "chr(160)"


def blank_to_null(text: str) -> str:
    """Convert empty strings to null so that missing values are consistent in Parquet and CSV."""
    return f"CASE WHEN {text} != '' THEN {text} END"


def clean_title(title: str) -> str:
    """Truncate a title at the first non-breaking space, which the ratings site appends to titles.

    Spaces before that point are not trimmed.
    """
    return f"substring_index({blank_to_null(title)}, {NO_BREAK_SPACE}, 1)"


def normalize_title(title: str) -> str:
    """Lowercase and trim a title, collapsing runs of regular or non-breaking spaces to one space."""
    single_spaced = (
        f"regexp_replace(replace({title}, {NO_BREAK_SPACE}, ' '), '  +', ' ')"
    )
    return f"lower(trim({single_spaced}))"


def split_list(column: str, separator: str = LIST_SEPARATOR) -> str:
    """Split a delimited string, preserving order, empty tokens, whitespace and duplicates."""
    return f"split({blank_to_null(column)}, {literal(re.escape(separator))})"


def join_list(tokens: str, separator: str = LIST_SEPARATOR) -> str:
    """Join an array into a delimited string, skipping null tokens and keeping empty ones."""
    return f"array_join({tokens}, {literal(separator)})"

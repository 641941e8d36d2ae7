"""Normalization and validation of deadline labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximum label length accepted by the form, in code points.
MAX_LABEL_LENGTH = 24

# Whitespace characters, for use inside a regex character class. Spark's built-in trim only strips U+0020.
WHITESPACE_CHARS = r"\t-\r\x1c-\x1f\p{Z}"


def clean_label(raw_label: Column) -> Column:
    """Normalize an entered label for storage: truncate to the form's limit, then trim. Null becomes ``''``."""
    truncated = F.substring(F.coalesce(raw_label, F.lit("")), 1, MAX_LABEL_LENGTH)
    return F.regexp_replace(
        truncated, rf"\A[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+\z", ""
    )


def is_blank(label: Column) -> Column:
    """Return whether a label is null, empty or only whitespace."""
    return label.isNull() | ~label.rlike(f"[^{WHITESPACE_CHARS}]")


def is_invalid_label(label: Column) -> Column:
    """Return whether a stored label is null, too long or untrimmed, and so cannot have come from the form."""
    is_untrimmed = label.rlike(rf"\A[{WHITESPACE_CHARS}]|[{WHITESPACE_CHARS}]\z")
    return label.isNull() | (F.length(label) > MAX_LABEL_LENGTH) | is_untrimmed

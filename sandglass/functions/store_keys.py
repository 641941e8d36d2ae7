"""Keys for a record's target and label entries in a device's key-value store."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A key is one of these prefixes followed by the deadline id in decimal.
TARGET_PREFIX = "target_millis_"
LABEL_PREFIX = "label_"

_PREFIX_PATTERN = rf"\A(?:{TARGET_PREFIX}|{LABEL_PREFIX})"


def entry_key(prefix: str, deadline_id: Column) -> Column:
    """Build the key for a deadline's target or label entry."""
    return F.concat(F.lit(prefix), deadline_id.cast("string"))


def parse_key_id(key: Column) -> Column:
    """Parse the deadline id from a key. Return null unless the key exactly matches the :func:`entry_key` format."""
    return F.regexp_extract(key, _PREFIX_PATTERN + r"(0|-?[1-9][0-9]*)\z", 1).try_cast(
        "long"
    )


def classify_invalid_key(key: Column) -> Column:
    """Classify a key with no valid id as ``NULL_KEY``, ``MALFORMED_KEY`` or ``FOREIGN_KEY`` (from another app)."""
    return (
        F.when(key.isNull(), "NULL_KEY")
        .when(key.rlike("(?i)" + _PREFIX_PATTERN), "MALFORMED_KEY")
        .otherwise("FOREIGN_KEY")
    )

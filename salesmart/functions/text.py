"""Standardize codes, keys and names. "Space" always means U+0020, not other whitespace.

Codes are ASCII, so they are matched with a case-insensitive regex flag. ``upper`` would make every
executor spend seconds loading Unicode case tables.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "n/a"


def decode_values(
    code: Column, labels: Mapping[str, str], default: Column | str = UNKNOWN
) -> Column:
    """Map a code to its label, ignoring case and surrounding spaces."""
    cases = []
    for label in dict.fromkeys(labels.values()):
        pattern = "|".join(re.escape(key) for key in labels if labels[key] == label)
        cases.append(F.when(code.rlike(rf"(?i)\A *(?:{pattern}) *\z"), label))
    return F.coalesce(*cases, F.lit(default))


def coalesce_unknown(primary: Column, fallback: Column) -> Column:
    """Return ``primary`` unless null or ``UNKNOWN``, then ``fallback``, then ``UNKNOWN``."""
    return F.when(primary != UNKNOWN, primary).otherwise(
        F.coalesce(fallback, F.lit(UNKNOWN))
    )


def normalize_key(key: Column, *, prefix: str = "", remove: str = "") -> Column:
    """Strip one leading ``prefix`` (case-insensitive) and every occurrence of ``remove``."""
    if prefix:
        has_prefix = key.rlike(rf"(?i)\A{re.escape(prefix)}")
        key = F.when(has_prefix, F.substr(key, F.lit(len(prefix) + 1))).otherwise(key)
    if remove:
        key = F.replace(key, F.lit(remove))
    return key


def is_padded(text: Column) -> Column:
    """Check whether a string starts or ends with a space."""
    return text.startswith(" ") | text.endswith(" ")


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or contains only spaces."""
    return F.trim(text) == ""


def full_name(
    first: Column | str = "first_name", last: Column | str = "last_name"
) -> Column:
    """Concatenate first and last name with a space. Return null if either is null."""
    return F.concat(first, F.lit(" "), last)

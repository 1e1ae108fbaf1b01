"""Text rules shared by search, feeds, ingest and profiles."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Allowed values of the stored tables' domains.
CATEGORIES = ("THEFT", "HARASSMENT", "ACCIDENT", "ROAD_HAZARD", "SUSPICIOUS", "WATERLOGGING", "OTHER")
STATUSES = ("PENDING", "OPEN", "RESOLVED")
SEVERITIES = ("LOW", "MEDIUM", "HIGH", "CRITICAL")
ROLES = ("PUBLIC_USER", "ADMIN")
RELATIONS = ("Family", "Friend", "Colleague", "Doctor", "Police")

# Leading white space, optional sign and digits, as parseInt reads a number.
LEADING_INT = r"^\s*([+-]?[0-9]+)"
_LEADING_INT_RE = re.compile(r"^\s*([+-]?[0-9]+)")

# White space trimmed from both ends of form values.
_TRIM = r"(?U)^[\s\x{FEFF}]+|[\s\x{FEFF}]+$"


MAX_INTEGER = (1 << 63) - 1


def leading_int(text: Column) -> Column:
    """The leading integer of a text (``"12x"`` is 12), else NULL; one beyond 64 bits becomes the nearest that fits."""
    digits = F.regexp_extract(text, LEADING_INT, 1)
    nearest = F.when(digits.startswith("-"), F.lit(-MAX_INTEGER)).otherwise(F.lit(MAX_INTEGER))
    return F.when(digits != F.lit(""), F.coalesce(digits.try_cast("bigint"), nearest))


def whole_int(text: Column) -> Column:
    """The integer that a text consists of, else NULL (``"12x"``); one beyond 64 bits becomes the nearest that fits."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), leading_int(text))


def leading_int_py(text: str | None) -> int | None:
    """The same rule for a parameter given on the driver."""
    if text is None:
        return None
    m = _LEADING_INT_RE.match(str(text))
    return max(-MAX_INTEGER, min(MAX_INTEGER, int(m.group(1)))) if m else None


def trim_space(text: Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs and newlines included)."""
    return F.regexp_replace(text, _TRIM, "")


def like_pattern(keyword: Column) -> Column:
    """``%KEYWORD%`` for a case-folded LIKE: % and _ stay wildcards, a backslash is literal."""
    escaped = F.replace(F.upper(keyword), F.lit("\\"), F.lit("\\\\"))
    return F.concat(F.lit("%"), escaped, F.lit("%"))


def like_pattern_py(keyword: str) -> str:
    return "%" + keyword.upper().replace("\\", "\\\\") + "%"


def first_underscore_to_space(text: Column) -> Column:
    return F.regexp_replace(text, r"^([^_]*)_", "$1 ")


def preview(text: Column, length: int, suffix: str) -> Column:
    """The text if at most ``length`` code points, else its first ``length`` plus ``suffix``."""
    return F.when(
        F.char_length(text) > F.lit(length), F.concat(F.substring(text, 1, length), F.lit(suffix))
    ).otherwise(text)


def html_escape(text: Column) -> Column:
    """Escape &, < and > (ampersand first)."""
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    return F.replace(out, F.lit(">"), F.lit("&gt;"))


def utf8_bytes(text: Column) -> Column:
    return F.octet_length(text)

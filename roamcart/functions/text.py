"""Text cleaning expressions for raw order and user attributes.

Every helper returns a `Column` built from Spark's native string functions, so
it runs inside whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: U+0009..U+000D, U+0020,
# U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
# Spark's plain `trim` strips only U+0020, but raw labels carry tabs and
# no-break spaces as well.
UNICODE_WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: str | Column) -> Column:
    """Strip leading and trailing Unicode white space; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def normalize_code(c: str | Column) -> Column:
    """Currency and country codes: trimmed and upper-cased."""
    return F.upper(utrim(c))


def normalize_category(c: str | Column) -> Column:
    """Statuses and platforms: trimmed and lower-cased."""
    return F.lower(utrim(c))


def snake_case_label(c: str | Column) -> Column:
    """Each space becomes `_` first, then trim and lower-case.

    Replacing before trimming is deliberate: `" Apple Pay "` becomes
    `"_apple_pay_"`, which keeps the cleaned value stable for labels that are
    already stored that way downstream.
    """
    return F.lower(utrim(F.translate(_col(c), " ", "_")))


def null_if_sentinel(c: str | Column, sentinel: str = "None") -> Column:
    """Turn an exact sentinel text (case-sensitive) into NULL."""
    return F.nullif(_col(c), F.lit(sentinel))


# Placeholder hashed in place of a NULL part of a surrogate key.
SURROGATE_NULL = "_null_"


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the parts joined by `-`; NULL parts hash a placeholder."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(SURROGATE_NULL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def _extract_long(label: Column, pattern: str) -> Column:
    # regexp_extract returns '' when nothing matches; the cast must see NULL.
    # try_cast keeps a pathological digit run (beyond 19 digits) from failing
    # the whole run; it yields NULL like any other unparsable label.
    return F.nullif(F.regexp_extract(label, pattern, 1), F.lit("")).try_cast("bigint")


def package_data_gigabytes(label: str | Column) -> Column:
    """Digits directly before the first `GB` (case-sensitive, unanchored)."""
    return _extract_long(_col(label), r"(\d+)GB")


def package_validity_days(label: str | Column) -> Column:
    """Digits directly before the first ` Days` (case-sensitive, unanchored)."""
    return _extract_long(_col(label), r"(\d+) Days")


def is_unlimited_package(label: str | Column) -> Column:
    """True when the trimmed label is exactly `Unlimited`; NULL for a NULL label."""
    return utrim(label) == F.lit("Unlimited")

"""Cleansing expressions for legacy text, prices, dates and barcodes.

All are native ``Column`` expressions, evaluated inside whole-stage code
generation.  They never raise on dirty input: values that cannot be read
become NULL and callers flag them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_BACKSLASH_PAIR = r"\\\\"  # regex matching two backslash characters


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing spaces (not tabs or other white space)."""
    return F.btrim(_col(c), F.lit(" "))


def unescape_copy_text(c: Column | str) -> Column:
    """Decode one bulk-copy text field.

    ``\\N`` alone is NULL.  Otherwise, scanning left to right, ``\\\\`` is one
    backslash, ``\\t`` a tab and ``\\n`` a line feed.  Splitting on escaped
    backslash pairs first keeps the scan left to right, so ``\\\\t`` is a
    backslash followed by ``t``.
    """
    c = _col(c)
    pieces = F.split(c, _BACKSLASH_PAIR, -1)
    decoded = F.array_join(
        F.transform(
            pieces, lambda p: F.replace(F.replace(p, F.lit("\\t"), F.lit("\t")), F.lit("\\n"), F.lit("\n"))
        ),
        "\\",
    )
    return (
        F.when(c == F.lit("\\N"), F.lit(None).cast("string"))
        .when(F.instr(c, "\\") > 0, decoded)
        .otherwise(c)
    )


def escape_copy_text(c: Column | str) -> Column:
    """Encode a value as a bulk-copy text field; the inverse of ``unescape_copy_text``.

    NULL becomes ``\\N``; backslash, tab and line feed are written as ``\\\\``, ``\\t``
    and ``\\n``.  Nothing else changes: only a line feed ends a line.
    """
    c = _col(c).cast("string")
    escaped = F.replace(F.replace(F.replace(
        c, F.lit("\\"), F.lit("\\\\")), F.lit("\t"), F.lit("\\t")), F.lit("\n"), F.lit("\\n"))
    return F.coalesce(escaped, F.lit("\\N"))


def parse_integer(c: Column | str) -> Column:
    """An optionally signed decimal integer as bigint; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^[+-]?[0-9]+\z"), c.try_cast("bigint"))


def price_text(c: Column | str, strip: Sequence[str] = (",", "p$")) -> Column:
    """Price text with spaces trimmed and the ``strip`` strings removed; '' is NULL."""
    c = trim_spaces(c)
    for s in strip:
        c = F.replace(c, F.lit(s), F.lit(""))
    return F.nullif(c, F.lit(""))


def parse_price(c: Column | str, strip: Sequence[str] = (",", "p$")) -> Column:
    """Legacy price text to decimal(8,2), rounded half away from zero.

    Commas and the literal ``p$`` are removed (literal text, not a pattern).
    The rest must be an optionally signed decimal number; a value that does
    not fit decimal(8,2) after rounding is NULL.
    """
    text = price_text(c, strip)
    exact = F.when(text.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?\z"), text.try_cast("decimal(38,18)"))
    rounded = F.round(exact, 2)
    return F.when(F.abs(rounded) < F.lit(1_000_000), rounded.cast("decimal(8,2)"))


def price_is_bad(raw: Column | str, strip: Sequence[str] = (",", "p$")) -> Column:
    """True when non-blank price text cannot be read as decimal(8,2)."""
    return F.coalesce(price_text(raw, strip).isNotNull() & parse_price(raw, strip).isNull(), F.lit(False))


# Legacy creation-date layouts, as regex with year, month, day groups.
_DATE_LAYOUTS = (
    (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z", 1, 2, 3),  # yyyy-MM-dd
    (r"^([0-9]{4})([0-9]{2})([0-9]{2})\z", 1, 2, 3),  # yyyyMMdd
    (r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z", 3, 1, 2),  # M/d/yyyy
)


def parse_legacy_date(c: Column | str) -> Column:
    """Read a date in the first layout that gives a real calendar day, else NULL."""
    c = _col(c)
    out = F.lit(None).cast("date")
    for pattern, y, m, d in reversed(_DATE_LAYOUTS):
        iso = F.concat_ws(
            "-",
            F.regexp_extract(c, pattern, y),
            F.lpad(F.regexp_extract(c, pattern, m), 2, "0"),
            F.lpad(F.regexp_extract(c, pattern, d), 2, "0"),
        )
        out = F.when(c.rlike(pattern), F.try_to_date(iso, "yyyy-MM-dd")).otherwise(out)
    return out


def age_protect(date: Column | str, as_of: dt.date, months: int, value: int) -> Column:
    """``value`` when the date is strictly later than ``months`` before ``as_of``, else NULL."""
    cutoff = F.add_months(F.lit(as_of), -months)
    return F.when(_col(date) > cutoff, F.lit(value))


def clean_phone(c: Column | str) -> Column:
    """Keep only ASCII digits and hyphens, in order; NULL stays NULL."""
    return F.regexp_replace(_col(c), r"[^0-9\-]", "")


def normalize_barcode(
    c: Column | str,
    prefix: str,
    width: int = 9,
    strip_spaces: bool = False,
    keep_blank_and_zero: bool = False,
) -> Column:
    """The library's full item barcode for a legacy item number.

    A value starting with ``prefix`` stays.  Otherwise the decimal digits
    right after any leading spaces are read as a number (0 when there are
    none) and written after the prefix, zero-padded to ``width`` digits.
    ``strip_spaces`` removes every space first; ``keep_blank_and_zero``
    leaves '' and '0' (after stripping) as they are.
    """
    c = _col(c)
    if strip_spaces:
        c = F.replace(c, F.lit(" "), F.lit(""))
    digits = F.regexp_extract(c, r"^ *([0-9]+)", 1)
    number = F.regexp_replace(digits, r"^0+", "")
    padded = F.lpad(number, width, "0")
    # lpad truncates; keep every digit of a longer number.
    padded = F.when(F.length(number) > width, number).otherwise(padded)
    built = F.concat(F.lit(prefix), padded)
    out = F.when(c.startswith(prefix), c).otherwise(built)
    if keep_blank_and_zero:
        out = F.when(c.isin("", "0"), c).otherwise(out)
    return out


def _present(c: Column) -> Column:
    """Not NULL, not '', not only spaces, and not exactly '0'."""
    return c.isNotNull() & (trim_spaces(c) != "") & (c != "0")


def compose_note(first: Column | str, *optional: Column | str) -> Column:
    """The first part and each present optional part, each followed by a line feed."""
    parts = [F.concat(F.coalesce(_col(first), F.lit("")), F.lit("\n"))]
    for o in optional:
        o = _col(o)
        parts.append(F.when(_present(o), F.concat(o, F.lit("\n"))).otherwise(F.lit("")))
    return F.concat(*parts)


def fold_labels(c: Column | str, pairs: Sequence[tuple[str, str]]) -> Column:
    """Ordered literal substring replacements, each on the previous result."""
    c = _col(c)
    for old, new in pairs:
        c = F.replace(c, F.lit(old), F.lit(new))
    return c

"""ISBNs of catalogue records, as 13 digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stacksmith.functions.marc import fields_with_tag, subfield_values


def _weighted(text: Column, weights: list[int]) -> Column:
    """The sum of the first digits of ``text``, each times its weight; an X counts as 10."""
    total = F.lit(0)
    for at, weight in enumerate(weights, start=1):
        char = F.substring(text, at, 1)
        total = total + F.when(char.isin("x", "X"), 10).otherwise(F.ascii(char) - ord("0")) * weight
    return total


def normal_isbn(value: Column) -> Column:
    """The ISBN that a 020$a starts with, or NULL if there is none with a right check digit.

    Leading spaces are skipped; the ISBN ends at the next space or ``(``; hyphens do not
    count.  A ten-character ISBN becomes the 13-digit one of the same book.
    """
    text = F.replace(F.regexp_extract(value, r"^ *([^ (]*)", 1), F.lit("-"), F.lit(""))
    long_sum = _weighted(text, [1, 3] * 6 + [1])
    short_sum = _weighted(text, list(range(10, 0, -1)))
    first = F.concat(F.lit("978"), F.substring(text, 1, 9))
    check = (10 - _weighted(first, [1, 3] * 6) % 10) % 10
    return F.when(text.rlike(r"^97[89][0-9]{10}\z") & (long_sum % 10 == 0), text).when(
        text.rlike(r"^[0-9]{9}[0-9xX]\z") & (short_sum % 11 == 0), F.concat(first, check.cast("string"))
    )


def record_isbns(datafields: Column | str) -> Column:
    """The different ISBNs of a record, from every $a of every 020 field."""
    values = F.flatten(F.transform(fields_with_tag(datafields, "020"), lambda field: subfield_values(field, "a")))
    return F.array_distinct(F.filter(F.transform(values, normal_isbn), lambda isbn: isbn.isNotNull()))

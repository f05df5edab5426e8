"""Expressions over nested MARC records.

A record is ``leader``, ``controlfields`` (tag, value) and ``datafields``
(tag, ind1, ind2, subfields of code and value), all arrays in record order.
The functions here use Spark's higher-order array functions, which stay
in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fields_with_tag(datafields: Column | str, tag: str) -> Column:
    return F.filter(_c(datafields), lambda d: d["tag"] == F.lit(tag))


def subfield_values(field: Column, code: str) -> Column:
    return F.transform(F.filter(field["subfields"], lambda s: s["code"] == F.lit(code)), lambda s: s["value"])


def first_subfield(datafields: Column | str, tag: str, code: str) -> Column:
    """The first ``$code`` of the first field tagged ``tag``; NULL when absent."""
    first = F.try_element_at(fields_with_tag(datafields, tag), F.lit(1))
    return F.try_element_at(subfield_values(first, code), F.lit(1))


def first_control(controlfields: Column | str, tag: str) -> Column:
    """The value of the first control field tagged ``tag``."""
    hit = F.try_element_at(F.filter(_c(controlfields), lambda c: c["tag"] == F.lit(tag)), F.lit(1))
    return hit["value"]


def drop_empty(datafields: Column | str) -> Column:
    """Drop subfields whose value is '', then data fields left without subfields."""
    cleaned = F.transform(
        _c(datafields),
        lambda d: F.struct(
            d["tag"].alias("tag"),
            d["ind1"].alias("ind1"),
            d["ind2"].alias("ind2"),
            F.filter(d["subfields"], lambda s: s["value"] != F.lit("")).alias("subfields"),
        ),
    )
    return F.filter(cleaned, lambda d: F.size(d["subfields"]) > 0)


def data_field(tag: str, subfields: Sequence[tuple[str, Column]], ind1: str = " ", ind2: str = " ") -> Column:
    """A data field struct from (code, value) pairs."""
    subs = F.array(*[F.struct(F.lit(code).alias("code"), value.cast("string").alias("value"))
                     for code, value in subfields])
    return F.struct(F.lit(tag).alias("tag"), F.lit(ind1).alias("ind1"), F.lit(ind2).alias("ind2"),
                    subs.alias("subfields"))


def without_tags(datafields: Column | str, tags: Sequence[str]) -> Column:
    """Data fields whose tag is none of ``tags`` (exact match), in order."""
    listed = F.array(*[F.lit(t) for t in tags])
    return F.filter(_c(datafields), lambda d: ~F.array_contains(listed, d["tag"]))


def replace_field(datafields: Column | str, tag: str, field: Column) -> Column:
    """Remove every field tagged ``tag`` and append ``field``."""
    return F.array_append(without_tags(datafields, [tag]), field)


def rewrite_subfield(datafields: Column | str, tag: str, code: str, fn) -> Column:
    """Apply ``fn`` to every ``$code`` of every field tagged ``tag``."""
    return F.transform(
        _c(datafields),
        lambda d: F.when(
            d["tag"] == F.lit(tag),
            d.withField(
                "subfields",
                F.transform(
                    d["subfields"],
                    lambda s: F.when(s["code"] == F.lit(code), s.withField("value", fn(s["value"]))).otherwise(s),
                ),
            ),
        ).otherwise(d),
    )


@F.pandas_udf(StructType([StructField(n, StringType()) for n in ("title", "author", "isbn")]))
def nfc_parts(title: pd.Series, author: pd.Series, isbn: pd.Series) -> pd.DataFrame:
    """Unicode NFC of the three key parts (Spark has no built-in for it)."""
    return pd.DataFrame({
        "title": title.str.normalize("NFC"),
        "author": author.str.normalize("NFC"),
        "isbn": isbn.str.normalize("NFC"),
    })


def reduce_text(c: Column) -> Column:
    """Lower case, letters and digits only."""
    return F.regexp_replace(F.lower(c), r"[^\p{L}\p{N}]", "")


def match_key(datafields: Column | str) -> tuple[Column, Column]:
    """(title part, whole key): NFC, lower-cased letters and digits of 245$a, 100$a
    and 020$a ('' when absent), joined by '|'."""
    parts = nfc_parts(*[F.coalesce(first_subfield(datafields, tag, "a"), F.lit("")) for tag in ("245", "100", "020")])
    title = reduce_text(parts["title"])
    return title, F.concat_ws("|", title, reduce_text(parts["author"]), reduce_text(parts["isbn"]))


@F.pandas_udf(StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC."""
    return text.str.normalize("NFC")


def work_key(datafields: Column | str, tags: Sequence[str]) -> tuple[Column, Column]:
    """(first part, whole key) of the work a record belongs to: the $a of ``tags``, reduced as in ``match_key``."""
    parts = [reduce_text(nfc(F.coalesce(first_subfield(datafields, tag, "a"), F.lit("")))) for tag in tags]
    return parts[0], F.concat_ws("|", *parts)

"""Patron migration: one CSV export into linked users, cards and addresses.

The export is read by position (its header names differ from the target),
records that cannot be migrated are set aside with their raw text, each
legacy type is resolved to a profile in two hops, and every migrated
record yields a user, a card and an address sharing one id, so the links
in both directions are known before anything is written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stacksmith.functions.cleanse import clean_phone, parse_integer
from stacksmith.operators.dedupe import assert_unique
from stacksmith.operators.keys import assign_ids
from stacksmith.operators.link import bounded_broadcast
from stacksmith.settings import MigrationSettings
from stacksmith.sources.csv_records import read_csv_records

PATRON_FIELDS = (
    "patron_id",
    "l_profile",
    "last_name",
    "first_name",
    "email",
    "address_type",
    "street1",
    "street2",
    "city",
    "province",
    "country",
    "postal_code",
    "phone",
    "password",
)

DEFAULT = MigrationSettings()


def patron_files(export_lines: DataFrame, prefix: str = "patrons/") -> DataFrame:
    return export_lines.filter(F.col("file_name").startswith(prefix))


def patron_records(export_lines: DataFrame) -> DataFrame:
    """Every data record of the patron files with ``reason`` (NULL when readable).

    Reasons: 'field_count' (not exactly 14 fields), 'bad_id' (first field not
    an integer), 'duplicate_id' (an earlier readable record has the same id).
    """
    records = read_csv_records(patron_files(export_lines), first_line=1, empty_is_null=True)
    records = records.filter(~F.col("is_header"))
    pid = parse_integer(F.try_element_at(F.col("fields"), F.lit(1)))
    records = records.withColumn("patron_id", F.when(F.col("n_fields") == len(PATRON_FIELDS), pid))
    readable = records.filter(F.col("patron_id").isNotNull())
    firsts = readable.groupBy("patron_id").agg(
        F.min(F.struct("file_name", "line_no")).alias("_first")
    )
    records = records.join(firsts, "patron_id", "left")
    is_first = (F.col("_first.file_name") == F.col("file_name")) & (F.col("_first.line_no") == F.col("line_no"))
    reason = (
        F.when(F.col("n_fields") != len(PATRON_FIELDS), "field_count")
        .when(F.col("patron_id").isNull(), "bad_id")
        .when(~is_first, "duplicate_id")
    )
    return records.withColumn("reason", reason).drop("_first")


def _with_fields(records: DataFrame, s: MigrationSettings) -> DataFrame:
    cols = [F.col("file_name"), F.col("line_no"), F.col("patron_id")]
    for i, name in enumerate(PATRON_FIELDS[1:], start=2):
        cols.append(F.try_element_at(F.col("fields"), F.lit(i)).alias(name))
    cols += [
        F.lit(s.default_profile).alias("profile"),
        F.lit(s.ident_type).alias("ident_type"),
        F.lit(s.library).alias("home_ou"),
        F.lit(s.claims_returned_count).alias("claims_returned_count"),
        F.lit(s.net_access_level).alias("net_access_level"),
    ]
    return records.select(*cols)


def read_patron_csv(export_lines: DataFrame, s: MigrationSettings = DEFAULT) -> DataFrame:
    """Readable patron records bound by position, with defaults for absent columns."""
    records = patron_records(export_lines)
    return _with_fields(records.filter(F.col("reason").isNull() | (F.col("reason") == "duplicate_id")), s)


def patron_rejects(export_lines: DataFrame) -> DataFrame:
    """Records that cannot be migrated, with reason and raw text."""
    return patron_records(export_lines).filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", F.col("text").alias("raw")
    )


def resolve_profiles(patrons: DataFrame, profile_map: DataFrame, profiles: DataFrame,
                     s: MigrationSettings = DEFAULT) -> DataFrame:
    """Add ``mapped_name`` (legacy name through the map) and ``profile`` (its id, else the default)."""
    assert_unique(profile_map, F.col("old"), "profile_map")
    assert_unique(profiles, F.col("name"), "profiles")
    pmap = bounded_broadcast(
        profile_map.select(F.col("old").alias("_old"), F.col("new").alias("_new"), F.lit(True).alias("_hit"))
    )
    ids = bounded_broadcast(profiles.select(F.col("name").alias("_name"), F.col("id").alias("_pid")))
    df = patrons.join(pmap, F.col("l_profile") == F.col("_old"), "left")
    df = df.withColumn("mapped_name", F.when(F.col("_hit"), F.col("_new")).otherwise(F.col("l_profile")))
    df = df.join(ids, F.col("mapped_name") == F.col("_name"), "left")
    df = df.withColumn("profile", F.coalesce(F.col("_pid"), F.lit(s.default_profile)))
    return df.drop("_old", "_new", "_hit", "_name", "_pid")


def migrated_patrons(export_lines: DataFrame, profile_map: DataFrame, profiles: DataFrame,
                     s: MigrationSettings = DEFAULT, records: DataFrame | None = None) -> DataFrame:
    """Migrated records with ``k``, their rank in file order, and the resolved profile.

    ``records`` may pass in the result of ``patron_records`` when it is
    already at hand.
    """
    if records is None:
        records = patron_records(export_lines)
    records = records.filter(F.col("reason").isNull())
    patrons = _with_fields(records, s).drop("profile")
    patrons = resolve_profiles(patrons, profile_map, profiles, s)
    return assign_ids(patrons, ["file_name", "line_no"], 1, out="k")


def _id_text(c: Column) -> Column:
    return c.cast("string")


def users(migrated: DataFrame, s: MigrationSettings = DEFAULT,
          initial_password: Callable[[Column], Column] = _id_text) -> DataFrame:
    """User rows; the first password is ``initial_password`` of the settings' password column."""
    pid = F.col("patron_id").cast("string")
    return migrated.select(
        F.col("k").alias("id"),
        pid.alias("usrname"),
        initial_password(F.col(s.initial_password_column)).alias("passwd"),
        pid.alias("ident_value"),
        "profile",
        "email",
        F.col("first_name").alias("first_given_name"),
        F.col("last_name").alias("family_name"),
        clean_phone("phone").alias("day_phone"),
        "ident_type",
        "home_ou",
        "claims_returned_count",
        "net_access_level",
        F.col("k").alias("card"),
        F.col("k").alias("mailing_address"),
        F.col("k").alias("billing_address"),
    )


def cards(migrated: DataFrame) -> DataFrame:
    """One card per user, its barcode the legacy patron number."""
    return migrated.select(
        F.col("k").alias("id"), F.col("k").alias("usr"), F.col("patron_id").cast("string").alias("barcode")
    )


def addresses(migrated: DataFrame) -> DataFrame:
    """One address per user, used for mail and billing."""
    return migrated.select(
        F.col("k").alias("id"),
        F.col("k").alias("usr"),
        "street1",
        "street2",
        "city",
        F.col("province").alias("state"),
        "country",
        F.col("postal_code").alias("post_code"),
    )


def clean_phones(patrons: DataFrame) -> DataFrame:
    return patrons.select("file_name", "line_no", F.col("phone").alias("phone_in"),
                          clean_phone("phone").alias("day_phone"))


def duplicate_patron_ids(patrons: DataFrame) -> DataFrame:
    """Patron numbers on two or more readable records, and whether those agree fully."""
    record = F.struct(*[F.col(c) for c in PATRON_FIELDS])
    return (
        patrons.groupBy("patron_id")
        .agg(F.count(F.lit(1)).alias("n"), F.min(record).alias("_lo"), F.max(record).alias("_hi"))
        .filter(F.col("n") > 1)
        .select("patron_id", "n", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))
    )

"""Job settings shared by the migration plans."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class MigrationSettings:
    """Site constants of one library's migration.

    library: the org unit that receives the items and patrons.
    barcode_prefix: prefix of the library's full item barcodes.
    barcode_digits: zero-padded width of the number after the prefix.
    excluded_locations: legacy shelves whose items are not migrated
        (compared exactly, before any case folding).
    as_of: the migration's reference day; items created in the
        ``age_protect_months`` before it are age protected.
    load_time: timestamp used for default create and edit dates.
    first_new_bib_id: first id given to incoming catalogue records; it
        exceeds every id in the shared catalogue.
    default_profile: patron group for unmapped legacy types.
    initial_password_column: patron column whose text is the first password
        (the patron id by default, which is guessable; 'password' keeps the
        legacy PIN).
    """

    library: int = 105
    barcode_prefix: str = "33577"
    barcode_digits: int = 9
    excluded_locations: tuple[str, ...] = (
        "Staff only",
        "Withdrawn Pending",
        "Lost Items",
        "Bindery",
        "Cassette Kits",
    )
    as_of: dt.date = dt.date(2012, 8, 31)
    age_protect_months: int = 6
    age_protect_value: int = 2
    load_time: dt.datetime = dt.datetime(2012, 9, 1, 0, 0, tzinfo=dt.timezone.utc)
    first_new_bib_id: int = 1_000_000_000_000
    default_profile: int = 14
    ident_type: int = 3
    net_access_level: int = 2
    claims_returned_count: int = 0
    holdings_preamble_lines: int = 3
    # Tags of the local and holdings data fields removed before loading.
    local_field_tags: tuple[str, ...] = ("852", "029", "049", "590", "949", "989", "999")
    # Fields whose $a tells which work a loaded record belongs to; without the first there is no key.
    work_key_tags: tuple[str, ...] = ("245", "100")
    generated_tcn_prefix: str = "gc"
    # Column of the patron export whose text becomes a new user's first password.
    initial_password_column: str = "patron_id"
    # Ordered substring replacements that fold related location names.
    location_folds: tuple[tuple[str, str], ...] = field(
        default=(
            ("LOCAL HISTORY (JUVENILE)", "LOCAL HISTORY"),
            ("PERIODICALS (TEEN)", "PERIODICALS"),
            ("BIOGRAPHIES (TEEN)", "BIOGRAPHIES"),
            ("FILMS (CHILDREN)", "FILMS (DISC)"),
        )
    )

    @property
    def load_time_utc(self) -> str:
        """The load time as an ISO string in UTC, for ``to_timestamp``."""
        return self.load_time.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")

"""Catalogue table definitions and constraints, and the schemas of the input tables."""

from __future__ import annotations

from dataclasses import dataclass

PRICE_TYPE = "decimal(6,2)"
REQUESTED_PRICE_TYPE = "decimal(14,4)"
ASIN_LENGTH = 10
TEXT_LENGTH = 100


@dataclass(frozen=True)
class Field:
    """A non-nullable column. ``max_length`` counts Unicode code points."""

    name: str
    type: str
    max_length: int | None = None


@dataclass(frozen=True)
class Check:
    """A named CHECK constraint. A row violates it if the SQL condition evaluates to false."""

    name: str
    condition: str


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key that references the primary key of ``parent``, with cascading deletes."""

    name: str
    columns: tuple[str, ...]
    parent: Table

    @property
    def definition(self) -> str:
        return (
            f"FOREIGN KEY ({', '.join(self.columns)}) REFERENCES {self.parent.name} "
            f"({', '.join(self.parent.primary_key)}) ON DELETE CASCADE"
        )


@dataclass(frozen=True)
class Table:
    """A table and its constraints. The primary key always starts with the ASIN (product code)."""

    name: str
    fields: tuple[Field, ...]
    primary_key: tuple[str, ...]
    check: Check
    foreign_key: ForeignKey | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def asin(self) -> str:
        return self.primary_key[0]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def staged_ddl(self) -> str:
        """The staging table schema, which adds ``row_id`` and widens the price type."""
        return f"row_id bigint, {self.ddl.replace(PRICE_TYPE, REQUESTED_PRICE_TYPE)}"


CD = Table(
    "cd",
    fields=(
        Field("asin", "string", ASIN_LENGTH),
        Field("artist", "string", TEXT_LENGTH),
        Field("label", "string", TEXT_LENGTH),
        Field("title", "string", TEXT_LENGTH),
        Field("low_used_price", PRICE_TYPE),
        Field("low_new_price", PRICE_TYPE),
    ),
    primary_key=("asin",),
    check=Check("check_prices", "low_used_price >= 0 AND low_new_price >= 0"),
)

DISC = Table(
    "disc",
    fields=(Field("cd_asin", "string", ASIN_LENGTH), Field("number", "int")),
    primary_key=("cd_asin", "number"),
    check=Check("check_disc_number", "number >= 1"),
    foreign_key=ForeignKey("fkey_cd", ("cd_asin",), CD),
)

TRACK = Table(
    "track",
    fields=(
        Field("cd_asin", "string", ASIN_LENGTH),
        Field("disc_number", "int"),
        Field("title", "string", TEXT_LENGTH),
        Field("number", "int"),
    ),
    primary_key=("cd_asin", "disc_number", "title", "number"),
    check=Check("check_track_number", "number >= 1"),
    foreign_key=ForeignKey("fkey_disc", ("cd_asin", "disc_number"), DISC),
)

# In dependency order: parent tables precede their child tables.
TABLES = (CD, DISC, TRACK)

FEED_FILES_SCHEMA = (
    "file_id bigint, file_name string, fetched_at timestamp_ntz, xml_text string"
)

# In all three logs the id and timestamp are never null, and rows with the same id are duplicates.
PRICE_CHANGES_SCHEMA = f"change_id bigint, changed_at timestamp_ntz, asin string, new_price {REQUESTED_PRICE_TYPE}"
DELETE_REQUESTS_SCHEMA = (
    "delete_id bigint, requested_at timestamp_ntz, asin string, disc_number int"
)
LOOKUP_REQUESTS_SCHEMA = (
    "request_id bigint, requested_at timestamp_ntz, request_type string, "
    "asin string, disc_number int, artist string"
)

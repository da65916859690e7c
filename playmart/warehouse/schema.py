"""Schemas of the eight warehouse tables: five dimensions, a bridge table and two fact tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# A column has the same type in every table that contains it.
COLUMN_TYPES = {
    "game_id": "bigint",
    "name": "string",
    "required_age": "int",
    "about_the_game": "string",
    "genre_id": "bigint",
    "genre_name": "string",
    "publisher_id": "bigint",
    "publisher_name": "string",
    "developer_id": "bigint",
    "developer_name": "string",
    "date_id": "bigint",
    "release_date": "date",
    "release_year": "int",
    "release_month": "int",
    "release_day": "int",
    "price": "double",
    "achievements": "int",
    "peak_ccu": "int",
    "average_playtime_forever": "int",
    "discount": "double",
    "avg_ach_pct": "double",
}

MEASURES = ("price", "achievements", "peak_ccu", "average_playtime_forever", "discount")


@dataclass(frozen=True, eq=False)
class TableSchema:
    """A table's columns and constraints.

    `columns` is the stored column order and `exported_as` the order in CSV exports, if different.
    `foreign_keys` maps a column to the table it references, whose primary key has the same name.
    """

    name: str
    columns: tuple[str, ...]
    primary_key: tuple[str, ...]
    unique_name: str | None = None
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    exported_as: tuple[str, ...] | None = None

    @property
    def csv_columns(self) -> tuple[str, ...]:
        return self.exported_as or self.columns

    @property
    def types(self) -> dict[str, str]:
        return {name: COLUMN_TYPES[name] for name in self.columns}

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )

    @property
    def required(self) -> tuple[str, ...]:
        return (
            (*self.primary_key, self.unique_name)
            if self.unique_name
            else self.primary_key
        )


def _define_name_dimension(
    table: str, key_column: str, name_column: str
) -> TableSchema:
    return TableSchema(
        table,
        (key_column, name_column),
        primary_key=(key_column,),
        unique_name=name_column,
        exported_as=(name_column, key_column),
    )


_FACT_KEYS = ("game_id", "developer_id", "publisher_id", "date_id")

DIMENSIONS = (
    TableSchema(
        "dim_games",
        ("game_id", "name", "required_age", "about_the_game"),
        primary_key=("game_id",),
    ),
    _define_name_dimension("dim_genres", "genre_id", "genre_name"),
    _define_name_dimension("dim_publishers", "publisher_id", "publisher_name"),
    _define_name_dimension("dim_developers", "developer_id", "developer_name"),
    TableSchema(
        "dim_date",
        ("date_id", "release_date", "release_year", "release_month", "release_day"),
        primary_key=("date_id",),
        exported_as=(
            "release_date",
            "date_id",
            "release_year",
            "release_month",
            "release_day",
        ),
    ),
)

DEPENDENT_TABLES = (
    TableSchema(
        "bridge_game_genres",
        ("game_id", "genre_id"),
        primary_key=("game_id", "genre_id"),
        foreign_keys={"game_id": "dim_games", "genre_id": "dim_genres"},
    ),
    TableSchema(
        "fact_game_statistics",
        (*_FACT_KEYS, *MEASURES),
        primary_key=("game_id",),
        foreign_keys={
            "game_id": "dim_games",
            "developer_id": "dim_developers",
            "publisher_id": "dim_publishers",
            "date_id": "dim_date",
        },
        exported_as=(
            *_FACT_KEYS,
            "price",
            "achievements",
            "average_playtime_forever",
            "discount",
            "peak_ccu",
        ),
    ),
    TableSchema(
        "fact_achievements",
        ("game_id", "avg_ach_pct"),
        primary_key=("game_id",),
        foreign_keys={"game_id": "dim_games"},
    ),
)

# All tables by name, in load order: parents come before the tables that reference them.
TABLES = {table.name: table for table in (*DIMENSIONS, *DEPENDENT_TABLES)}

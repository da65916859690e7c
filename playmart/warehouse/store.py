"""Warehouse storage: a database in Spark's catalog, with one Parquet table per table schema."""

import hashlib
from collections.abc import Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from playmart.concurrency import map_concurrently
from playmart.operators.frames import row_counts
from playmart.storage import files
from playmart.storage.tables import replace_table, create_small_df
from playmart.warehouse.schema import DEPENDENT_TABLES, DIMENSIONS, TABLES
from playmart.warehouse.views import SUPPORT_TABLES, VIEWS


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """Opens the warehouse in `folder`, creating its database and tables if they don't exist.

    All data is stored in the folder, so it can be reopened without a persistent metastore. The `database`
    name defaults to one derived from the folder. Writes are not validated here; the loaders do that.
    """

    def __init__(
        self, spark: SparkSession, folder: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)
        self.database = (
            database
            or f"playmart_{hashlib.sha256(self.folder.encode()).hexdigest()[:12]}"
        )
        if not self.database.isidentifier():
            raise ValueError(f"Not a database name: {self.database!r}")
        self._support_is_current = False
        self._create_if_absent()

    def read(self, name: str) -> DataFrame:
        """Read a table or a published view."""
        return self.spark.table(self._full_name(name))

    def row_counts(self, names: Iterable[str] = TABLES) -> DataFrame:
        """Return one `(object_name, row_count)` row for each named table or view."""
        return row_counts({name: self.read(name) for name in names}, "object_name")

    def replace(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite the given tables, parents first, and truncate every table that references one of them.

        Truncation runs first, so a crash can't leave stale facts referencing reassigned surrogate keys.
        """
        stale_tables = [
            table
            for table in DEPENDENT_TABLES
            if tables.keys() & set(table.foreign_keys.values())
        ]
        empty_tables = {
            table.name: create_small_df(self.spark, [], table.ddl)
            for table in stale_tables
            if self._has_files(table.name)
        }
        self._insert(empty_tables, overwrite=True)
        self._insert(tables, overwrite=True)
        self._keep_views_current()

    def append(self, tables: Mapping[str, DataFrame]) -> None:
        """Append rows to the given tables, parents first. A table's files become visible only once all are written."""
        self._insert(tables, overwrite=False)
        self._keep_views_current()

    def publish_views(self) -> None:
        """Create the four views in the database, and register temp views under their unqualified names.

        Every subsequent load also refreshes the rank and hot-key tables that the views read.
        """
        if not self._support_is_current:
            self._store_support_tables()
        qualified_names = {
            name: self._full_name(name) for name in (*TABLES, *SUPPORT_TABLES)
        }
        for name, query in VIEWS.items():
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self._full_name(name)} AS {query.format(**qualified_names)}"
            )
            self.spark.sql(
                f"CREATE OR REPLACE TEMPORARY VIEW {name} AS TABLE {self._full_name(name)}"
            )

    def _keep_views_current(self) -> None:
        if any(map(self._has_files, SUPPORT_TABLES)):
            self._store_support_tables()

    def _store_support_tables(self) -> None:
        tables = {name: self.read(name) for name in TABLES}

        def write_support_table(name: str) -> None:
            support_df = replace_table(
                SUPPORT_TABLES[name](tables), f"{self.folder}/{name}"
            )
            self._declare(name, support_df.schema.toDDL())
            self.spark.catalog.refreshTable(self._full_name(name))

        map_concurrently(self.spark, write_support_table, SUPPORT_TABLES)
        self._support_is_current = True

    def _full_name(self, name: str) -> str:
        return f"{self.database}.{name}"

    def _has_files(self, name: str) -> bool:
        return bool(files.list_names(self.spark, f"{self.folder}/{name}"))

    def _create_if_absent(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {_quote_sql_string(self.folder)}"
        )
        location = unquote(self.spark.catalog.getDatabase(self.database).locationUri)
        if files.qualify_path(self.spark, location) != self.folder:
            raise ValueError(
                f"The database {self.database} lies in {location}, not in {self.folder}"
            )
        for name, table in TABLES.items():
            self._declare(name, table.ddl)

    def _declare(self, name: str, schema_ddl: str) -> None:
        path = f"{self.folder}/{name}"
        files.make_folder(self.spark, path)
        definition = f"({schema_ddl}) USING parquet LOCATION {_quote_sql_string(path)}"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._full_name(name)} {definition}"
        )

    def _insert(self, tables: Mapping[str, DataFrame], overwrite: bool) -> None:
        def insert_into_table(name: str) -> None:
            tables[name].select(*TABLES[name].columns).write.insertInto(
                self._full_name(name), overwrite
            )

        self._support_is_current = False
        for table_group in (DIMENSIONS, DEPENDENT_TABLES):
            map_concurrently(
                self.spark,
                insert_into_table,
                [table.name for table in table_group if table.name in tables],
            )

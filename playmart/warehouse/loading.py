"""Load exports into the warehouse, accepting or rejecting each table as a whole.

An export maps table names to materialized DataFrames with that table's columns and the malformed-record
flag `misfit`. It may omit tables.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from playmart.concurrency import map_concurrently
from playmart.sources.csv_files import CsvHeaderError, find_csv, read_untrusted_csv
from playmart.storage.scratch import materialize
from playmart.storage.tables import create_small_df
from playmart.warehouse.schema import DEPENDENT_TABLES, DIMENSIONS, TABLES
from playmart.warehouse.store import Warehouse
from playmart.warehouse.validation import (
    InvalidExportError,
    ViolationCounts,
    count_violations,
)

log = logging.getLogger(__name__)

Export = Mapping[str, DataFrame]


def read_csv_export(spark: SparkSession, folder: str) -> tuple[Export, dict[str, str]]:
    """Parse and materialize one CSV per table from `folder`. Return the export and any header errors by table.

    A file with a bad header is represented by one malformed record, so it fails like any other invalid table.
    """
    paths = {name: path for name in TABLES if (path := find_csv(spark, folder, name))}
    header_errors = {}

    def read_table_csv(name: str) -> DataFrame:
        table = TABLES[name]
        try:
            return materialize(read_untrusted_csv(spark, paths[name], table))
        except CsvHeaderError as error:
            log.warning("Can't read %s: %s", name, error)
            header_errors[name] = str(error)
            return create_small_df(
                spark,
                [[*(None for _ in table.columns), True]],
                f"{table.ddl}, misfit boolean",
            )

    return map_concurrently(spark, read_table_csv, paths), header_errors


def validate_reload(warehouse: Warehouse, export: Export) -> dict[str, ViolationCounts]:
    """Return violation counts for each exported table that can't be reloaded, without modifying the warehouse.

    Foreign keys are checked against the exported parent table if it is valid, otherwise against the stored one.
    """
    parents = {table.name: warehouse.read(table.name) for table in DIMENSIONS}
    failures = {}
    for table_group in (DIMENSIONS, DEPENDENT_TABLES):
        names = [table.name for table in table_group if table.name in export]
        results = map_concurrently(
            warehouse.spark,
            lambda name: count_violations(TABLES[name], export[name], parents),
            names,
        )
        failures.update(
            {name: violations for name, violations in results.items() if violations}
        )
        parents.update({name: export[name] for name in names if name not in failures})
    return failures


def reload_export(
    warehouse: Warehouse, export: Export, fail_fast: bool = True
) -> dict[str, str]:
    """Overwrite the tables present in the export, and return each table's status: loaded, failed or skipped.

    Reloading a parent truncates the tables that reference it. With `fail_fast`, an invalid table raises
    `InvalidExportError` before anything is written. Otherwise it is left out and the others are loaded.
    """
    failures = validate_reload(warehouse, export)
    if failures and fail_fast:
        raise InvalidExportError(failures)
    for name, violations in failures.items():
        log.warning("Not reloading %s: %s", name, violations)
    warehouse.replace({name: df for name, df in export.items() if name not in failures})
    return {
        name: (
            "failed" if name in failures else "loaded" if name in export else "skipped"
        )
        for name in TABLES
    }


def append_export(warehouse: Warehouse, export: Export) -> dict[str, str]:
    """Append the export's tables in load order, stopping at the first that violates a constraint.

    Return each table's status: appended, skipped, failed, or not_run if it comes after the failure.
    """
    # Dependent tables are appended only if all dimensions pass, so all tables can be validated concurrently.
    existing = {name: warehouse.read(name) for name in TABLES}
    parents = existing | {
        table.name: existing[table.name]
        .unionByName(df.drop("misfit"))
        .select(*table.primary_key)
        .distinct()
        for table in DIMENSIONS
        if (df := export.get(table.name)) is not None
    }
    violations = map_concurrently(
        warehouse.spark,
        lambda name: count_violations(
            TABLES[name], export[name], parents, existing[name]
        ),
        export,
    )
    statuses = dict.fromkeys(TABLES, "not_run")
    for name in TABLES:
        if violations.get(name):
            log.warning("Not appending to %s: %s", name, violations[name])
            statuses[name] = "failed"
            break
        statuses[name] = "appended" if name in export else "skipped"
    warehouse.append(
        {
            name: export[name]
            for name, status in statuses.items()
            if status == "appended"
        }
    )
    return statuses

"""Validate typed records against a table's schema and constraints before loading."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.constraints import find_duplicate_keys
from playmart.operators.frames import any_null, union_all
from playmart.warehouse.schema import TableSchema

# Maps each violation type in one table to the number of offending records or distinct values.
ViolationCounts = dict[str, int]


class InvalidExportError(ValueError):
    """Raised when staged records fail validation. `problems` holds the violation counts by table."""

    def __init__(self, violations: Mapping[str, ViolationCounts]) -> None:
        self.problems = dict(violations)
        super().__init__(
            "; ".join(f"{name}: {counts}" for name, counts in violations.items())
        )


def count_violations(
    table: TableSchema,
    df: DataFrame,
    parents: Mapping[str, DataFrame],
    existing_df: DataFrame | None = None,
) -> ViolationCounts:
    """Count the violations in `df`, which has the table's columns and the malformed-record flag `misfit`.

    For appends, pass `existing_df` to also check for duplicate keys and names against the existing rows.
    """
    combined_keys = df.select(*table.required)
    if existing_df is not None:
        combined_keys = combined_keys.unionByName(existing_df.select(*table.required))
    row_violation = F.when(F.col("misfit"), "misfit").when(
        any_null(table.required), "null_required"
    )
    checks = [
        (df.where(row_violation.isNotNull()), row_violation),
        (find_duplicate_keys(combined_keys, table.primary_key), F.lit("repeated_key")),
    ]
    if table.unique_name:
        checks.append(
            (
                find_duplicate_keys(combined_keys, [table.unique_name]),
                F.lit("repeated_name"),
            )
        )
    for column, parent in table.foreign_keys.items():
        orphan_keys = (
            df.select(column)
            .dropna()
            .distinct()
            .join(parents[parent], column, "left_anti")
        )
        checks.append((orphan_keys, F.lit(f"unknown_{column}")))
    violations = union_all(
        invalid_df.select(violation_type.alias("problem"))
        for invalid_df, violation_type in checks
    )
    return dict(sorted(violations.groupBy("problem").count().collect()))

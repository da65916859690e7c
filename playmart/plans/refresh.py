"""The nightly refresh: load the warehouse from catalogue documents and service responses, then publish its views.

Output folder layout:

    staging/<table>       the eight tables as CSV
    validated/<table>     the same records, cast to their types and validated
    warehouse/<table>     the loaded tables
    catalog_quarantine    the documents and entries that couldn't be parsed
    runs/<number>/        one run's landed responses, and marker files for its input and each completed stage
"""

import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.concurrency import map_concurrently
from playmart.games.achievements import (
    TOP_GAMES,
    build_achievement_facts,
    select_most_played,
)
from playmart.plans.catalog import is_strict, read_documents, stage_star
from playmart.plans.enrichment import load_recorded_service
from playmart.registry import job
from playmart.sources.csv_files import (
    read_untrusted_csv,
    read_trusted_csv,
    write_csv_tables,
)
from playmart.sources.inputs import get_input_path
from playmart.sources.lookup_service import (
    RESPONSE_SCHEMA,
    URL_TEMPLATE,
    LookupService,
    ingest_responses,
)
from playmart.storage import files
from playmart.storage.scratch import resolve_output_folder
from playmart.storage.tables import read_table, replace_table
from playmart.warehouse.loading import validate_reload
from playmart.warehouse.schema import DEPENDENT_TABLES, DIMENSIONS, TABLES, TableSchema
from playmart.warehouse.store import Warehouse
from playmart.warehouse.validation import InvalidExportError
from playmart.warehouse.views import VIEWS

log = logging.getLogger(__name__)

STAGES = (
    "stage_catalog",
    "look_up",
    "stage_achievements",
    "validate",
    "load_dimensions",
    "load_facts",
)

# Marks a run that completed or failed validation. Any other run is resumed if its input is unchanged.
_CLOSED = "closed"


def _resume_or_create_run(
    spark: SparkSession, folder: str, inputs: tuple, start_over: bool
) -> str:
    """Return the latest run's directory if it can be resumed with these inputs, otherwise create a new one."""
    runs_dir = f"{folder}/runs"
    input_marker = f"input-{hashlib.sha256(repr(inputs).encode()).hexdigest()}"
    last_run = max(
        (int(name) for name in files.list_names(spark, runs_dir) if name.isdigit()),
        default=0,
    )
    markers = files.list_names(spark, f"{runs_dir}/{last_run}")
    should_resume = (
        input_marker in markers and _CLOSED not in markers and not start_over
    )
    run_dir = f"{runs_dir}/{last_run if should_resume else last_run + 1}"
    files.touch(spark, f"{run_dir}/{input_marker}")
    return run_dir


@dataclass(frozen=True)
class Download:
    """The catalogue documents for a refresh. `version` changes whenever they do; if `strict`, all must be readable."""

    read: Callable[[], DataFrame]
    version: tuple
    strict: bool

    @classmethod
    def at(
        cls,
        spark: SparkSession,
        data_dir: str,
        json_path: str | None = None,
        strict: bool | None = None,
    ) -> "Download":
        """Create a download from the JSON files at `json_path` if given, otherwise from the landed table."""
        version = files.version(
            spark, json_path or get_input_path(data_dir, "catalog_files")
        )
        return cls(
            partial(read_documents, spark, data_dir, json_path),
            version,
            is_strict(strict, json_path),
        )


@dataclass(frozen=True)
class _RefreshRun:
    """A single refresh run. Every stage is idempotent, so an interrupted stage is simply rerun."""

    spark: SparkSession
    folder: str
    state: str
    warehouse: Warehouse
    download: Download
    service: LookupService
    url_template: str
    top: int

    @property
    def staging(self) -> str:
        return f"{self.folder}/staging"

    def proceed(self, stop_after: str | None) -> None:
        completed_stages = files.list_names(self.spark, self.state)
        for stage in STAGES:
            if stage not in completed_stages:
                log.info("Refresh %s: %s", self.state, stage)
                getattr(self, stage)()
                self._mark(stage)
            if stage == stop_after:
                return
        self.warehouse.publish_views()
        self._mark(_CLOSED)

    def stage_catalog(self) -> None:
        stage_star(self.download.read(), self.folder, self.download.strict)

    def look_up(self) -> None:
        fact = read_trusted_csv(
            self.spark, self.staging, TABLES["fact_game_statistics"]
        )
        ingest_responses(
            select_most_played(fact, self.top),
            self.service,
            f"{self.state}/answers",
            self.url_template,
        )

    def stage_achievements(self) -> None:
        responses = read_table(self.spark, f"{self.state}/answers", RESPONSE_SCHEMA)
        write_csv_tables(
            self.spark,
            {"fact_achievements": build_achievement_facts(responses)},
            self.staging,
        )

    def validate(self) -> None:
        def write_typed_table(name: str) -> DataFrame:
            records = read_untrusted_csv(
                self.spark, f"{self.staging}/{name}", TABLES[name]
            )
            return replace_table(records, f"{self.folder}/validated/{name}")

        if failures := validate_reload(
            self.warehouse, map_concurrently(self.spark, write_typed_table, TABLES)
        ):
            self._mark(_CLOSED)
            raise InvalidExportError(failures)

    def load_dimensions(self) -> None:
        self._load(DIMENSIONS)

    def load_facts(self) -> None:
        self._load(DEPENDENT_TABLES)

    def _load(self, tables: tuple[TableSchema, ...]) -> None:
        def read_validated(table: TableSchema) -> DataFrame:
            return self.spark.read.schema(table.ddl).parquet(
                f"{self.folder}/validated/{table.name}"
            )

        self.warehouse.replace({table.name: read_validated(table) for table in tables})

    def _mark(self, name: str) -> None:
        files.touch(self.spark, f"{self.state}/{name}")


def refresh_warehouse(
    spark: SparkSession,
    download: Download,
    service: LookupService,
    folder: str,
    database: str | None = None,
    url_template: str = URL_TEMPLATE,
    top: int = TOP_GAMES,
    stop_after: str | None = None,
    start_over: bool = False,
) -> Warehouse:
    """Refresh the warehouse under `folder`, or resume its latest run if that is incomplete.

    A run is resumed only with the same download, service type, `url_template` and `top`; `start_over` forces a
    new run. `CorruptDownloadError` and `InvalidExportError` leave the warehouse unchanged. `stop_after`
    names one of `STAGES`; stopping after `validate` prepares everything ahead of a short load window.
    """
    if stop_after not in (None, *STAGES):
        raise ValueError(f"{stop_after!r} is none of the stages {', '.join(STAGES)}")
    warehouse = Warehouse(spark, f"{folder}/warehouse", database)
    inputs = (
        download.version,
        download.strict,
        type(service).__name__,
        url_template,
        top,
    )
    run_dir = _resume_or_create_run(spark, folder, inputs, start_over)
    _RefreshRun(
        spark, folder, run_dir, warehouse, download, service, url_template, top
    ).proceed(stop_after)
    return warehouse


@job
def refresh_all(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    json_path: str | None = None,
    database: str | None = None,
    service: LookupService | None = None,
    url_template: str = URL_TEMPLATE,
    top: int = TOP_GAMES,
    stop_after: str | None = None,
    start_over: bool = False,
    strict: bool | None = None,
) -> DataFrame:
    """Run or resume the nightly refresh, publish the four views, and return the genre view.

    Without a `service`, lookups replay the landed responses. With `stop_after`, the tables' current row
    counts are returned instead. With `strict`, the default for `json_path`, an unreadable
    document fails the refresh before the warehouse is modified.
    """
    download = Download.at(spark, data_dir, json_path, strict)
    service = service or load_recorded_service(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    warehouse = refresh_warehouse(
        spark,
        download,
        service,
        folder,
        database,
        url_template,
        top,
        stop_after,
        start_over,
    )
    return warehouse.row_counts() if stop_after else warehouse.read("genre_view")


@job
def refresh_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_after: str = "load_dimensions",
) -> DataFrame:
    """Test recovery: stop a refresh mid-load, resume it, and return row counts for every table and view."""
    download = Download.at(spark, data_dir)
    service = load_recorded_service(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    refresh_warehouse(spark, download, service, folder, stop_after=stop_after)
    counts = refresh_warehouse(spark, download, service, folder).row_counts(
        [*TABLES, *VIEWS]
    )
    object_kind = F.when(F.col("object_name").isin(*VIEWS), "view").otherwise("table")
    return counts.select("object_name", object_kind.alias("object_kind"), "row_count")

"""Enrichment jobs that query the achievement service and compute scores from its responses."""

from pyspark.sql import DataFrame, SparkSession

from playmart.games.achievements import (
    TOP_GAMES,
    build_achievement_facts,
    select_most_played,
    drop_throttled,
    with_scores,
)
from playmart.registry import job
from playmart.sources.csv_files import (
    read_untrusted_csv,
    read_trusted_csv,
    write_csv_tables,
)
from playmart.sources.inputs import read_input
from playmart.sources.lookup_service import (
    URL_TEMPLATE,
    HttpService,
    RecordedLookupService,
    LookupService,
    ingest_responses,
)
from playmart.storage.scratch import resolve_output_folder, new_scratch_path
from playmart.warehouse.schema import TABLES


def load_recorded_service(spark: SparkSession, data_dir: str) -> RecordedLookupService:
    """Return a lookup service that replays the landed API responses."""
    return RecordedLookupService(read_input(spark, data_dir, "api_responses"))


@job
def score_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean achievement completion of each landed response, excluding throttled ones.

    Deduplication runs after scoring to avoid shuffling the response bodies.
    """
    scores_df = with_scores(
        drop_throttled(read_input(spark, data_dir, "api_responses"))
    )
    return scores_df.select(
        "response_id", "game_id", "status", "element_count", "avg_ach_pct"
    ).distinct()


@job
def enrich_top_games(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    top: int = TOP_GAMES,
    fact_csv: str | None = None,
    service: LookupService | None = None,
    url_template: str = URL_TEMPLATE,
    failure_score: float | None = 0.0,
) -> DataFrame:
    """Look up each of the `top` most played games once and stage `fact_achievements` as CSV.

    Games are selected from the staged fact table at `fact_csv` if given, otherwise from the raw catalogue.
    If `service` is omitted, the landed responses are replayed.
    """
    if fact_csv:
        games_df = read_untrusted_csv(
            spark, fact_csv, TABLES["fact_game_statistics"]
        ).where("game_id IS NOT NULL")
        games_df = (
            games_df.groupBy("game_id").max("peak_ccu").toDF("game_id", "peak_ccu")
        )
    else:
        games_df = read_input(spark, data_dir, "raw_games")
    service = service or load_recorded_service(spark, data_dir)
    responses_df = ingest_responses(
        select_most_played(games_df, top),
        service,
        new_scratch_path(spark, "answers"),
        url_template,
    )
    staging_dir = f"{resolve_output_folder(spark, output_dir)}/staging"
    write_csv_tables(
        spark,
        {"fact_achievements": build_achievement_facts(responses_df, failure_score)},
        staging_dir,
    )
    return read_trusted_csv(spark, staging_dir, TABLES["fact_achievements"])


@job
def lookup_all_games(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    service: LookupService | None = None,
    url_template: str = URL_TEMPLATE,
) -> DataFrame:
    """Look up every game once and write the responses to `answers`; a restart fetches only the missing ones.

    If `service` is omitted, the landed responses are replayed. `HttpService` handles rate limiting and timeouts.
    """
    games_df = read_input(spark, data_dir, "raw_games")
    path = f"{resolve_output_folder(spark, output_dir)}/answers"
    return ingest_responses(
        games_df, service or load_recorded_service(spark, data_dir), path, url_template
    )


@job
def fetch_live_achievements(
    spark: SparkSession,
    data_dir: str,
    url_template: str,
    output_dir: str | None = None,
    top: int = TOP_GAMES,
    service: LookupService | None = None,
) -> DataFrame:
    """Fetch and store live API responses for the `top` most played games, respecting the rate limit."""
    games_df = select_most_played(read_input(spark, data_dir, "raw_games"), top)
    return ingest_responses(
        games_df,
        service or HttpService(),
        f"{resolve_output_folder(spark, output_dir)}/answers",
        url_template,
    )

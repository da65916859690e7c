"""Streaming jobs that maintain one current row per game."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.concurrency import run_concurrently
from playmart.functions.text import clean_list
from playmart.games.achievements import (
    RESPONSE_ORDER,
    last_answers,
    drop_throttled,
    with_scores,
)
from playmart.games.feeds import UPDATE_ORDER, to_initial_updates, last_updates
from playmart.operators.cleaning import fill_unknown, placeholders_to_null
from playmart.operators.ranking import latest_per_key
from playmart.operators.skew import join_summary
from playmart.registry import job
from playmart.sources.inputs import read_input, stream_input
from playmart.sources.keyed_json import (
    parse_document_entries,
    parse_game_records,
    get_rejected_entries,
)
from playmart.storage.merged_table import MergedTable
from playmart.storage.scratch import checkpoint, resolve_output_folder, new_scratch_path
from playmart.storage.tables import replace_table
from playmart.streaming.runner import quarantine, run_stream
from playmart.warehouse.schema import TABLES


@job
def stream_catalog_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert catalogue records into `live_games`, keeping each game's highest `file_id` regardless of arrival order.

    Invalid documents and entries are written to `live_games_quarantine`.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/live_games"
    dimension = TABLES["dim_games"]
    table = MergedTable(
        spark,
        path,
        f"{dimension.ddl}, file_id bigint",
        combine=lambda df: latest_per_key(df, ["game_id"], ["file_id"]),
    )

    def process_batch(documents: DataFrame, batch_id: int) -> None:
        entries = checkpoint(parse_document_entries(documents))
        games = fill_unknown(
            placeholders_to_null(
                parse_game_records(entries).select(*dimension.columns, "file_id")
            )
        )
        run_concurrently(
            spark,
            lambda: table.merge(games, batch_id),
            lambda: quarantine(
                get_rejected_entries(entries), f"{path}_quarantine", "file_id", batch_id
            ),
        )

    run_stream(
        stream_input(spark, data_dir, "catalog_files", files_per_batch),
        process_batch,
        f"{path}_progress",
        poll_seconds,
    )
    return table.read()


@job
def stream_achievement_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Upsert scores into `live_achievements` using the nightly job's rules: failures score 0.0 and 429s are ignored.

    Responses for games missing from the catalogue are written to `live_achievements_quarantine`.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/live_achievements"
    schema = (
        "game_id bigint, avg_ach_pct double, response_id bigint, fetched_at timestamp"
    )
    table = MergedTable(spark, path, schema, combine=last_answers)
    scratch_path = new_scratch_path(spark, "unknown-games")

    def process_batch(responses: DataFrame, batch_id: int) -> None:
        games = read_input(spark, data_dir, "raw_games").select("game_id")

        def upsert_scores() -> None:
            scores = with_scores(last_answers(responses).join(games, "game_id"))
            table.merge(
                scores.select("game_id", "avg_ach_pct", *RESPONSE_ORDER), batch_id
            )

        def quarantine_unmatched() -> None:
            unknown_games = replace_table(
                responses.groupBy("game_id")
                .count()
                .join(games, "game_id", "left_anti"),
                scratch_path,
            )
            unmatched = join_summary(
                responses, unknown_games, ["game_id"], "count", "left_semi"
            )
            rejected = unmatched.withColumn("reason", F.lit("unknown_game"))
            quarantine(rejected, f"{path}_quarantine", "response_id", batch_id)

        run_concurrently(spark, upsert_scores, quarantine_unmatched)

    response_stream = drop_throttled(
        stream_input(spark, data_dir, "api_responses", files_per_batch)
    )
    run_stream(response_stream, process_batch, f"{path}_progress", poll_seconds)
    return table.read().drop("fetched_at")


@job
def stream_genre_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update `live_genre_totals` as games are repriced, moved between genres, added and delisted.

    Each batch subtracts its games' previous states from the totals and adds the new ones. Games are counted per
    genre and price, so all deltas are integers and no rounding error accumulates.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/live_genre_totals"
    state_columns = (
        "game_id",
        *UPDATE_ORDER,
        "delisted",
        "genres",
        "price",
        "peak_ccu",
    )
    states = MergedTable(
        spark,
        f"{path}_games",
        """game_id bigint, changed_at timestamp, update_id bigint, delisted boolean, genres array<string>,
           price double, peak_ccu int""",
        combine=last_updates,
    )
    schema = (
        "genre_name string, price double, games bigint, peaks bigint, peak_sum bigint"
    )
    totals = MergedTable(spark, path, schema, combine=_sum_genre_deltas)

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        old_states = checkpoint(states.read(updates.select("game_id")))
        new_states = last_updates(old_states.unionByName(updates))
        # Commit the totals first, so a replayed batch that still has to apply its deltas reads the old states.
        totals.merge(
            _compute_genre_deltas(new_states, 1).unionByName(
                _compute_genre_deltas(old_states, -1)
            ),
            batch_id,
        )
        states.merge(updates, batch_id)

    initial_states = to_initial_updates(
        read_input(spark, data_dir, "raw_games")
    ).select(*state_columns)
    initial_totals = _sum_genre_deltas(_compute_genre_deltas(initial_states, 1))
    run_concurrently(
        spark,
        lambda: states.start_with(initial_states),
        lambda: totals.start_with(initial_totals),
    )
    update_stream = stream_input(
        spark, data_dir, "game_updates", files_per_batch
    ).select(*state_columns)
    run_stream(update_stream, process_batch, f"{path}_progress", poll_seconds)
    return (
        totals.read()
        .groupBy("genre_name")
        .agg(
            F.sum("games").alias("game_count"),
            F.expr(
                "try_divide(sum(price * games), sum(games) FILTER (WHERE price IS NOT NULL))"
            ).alias("avg_price"),
            F.when(F.sum("peaks") > 0, F.sum("peak_sum")).alias("total_peak_ccu"),
        )
    )


def _compute_genre_deltas(states: DataFrame, sign: int) -> DataFrame:
    """Compute each listed game's delta for each of its genres. `sign` is 1 to add the game or -1 to retract it."""
    return states.where("NOT delisted").select(
        F.explode(F.array_distinct(clean_list("genres"))).alias("genre_name"),
        "price",
        F.lit(sign).alias("games"),
        (sign * F.isnotnull("peak_ccu").cast("int")).alias("peaks"),
        (sign * F.zeroifnull("peak_ccu").cast("bigint")).alias("peak_sum"),
    )


def _sum_genre_deltas(counts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("games", "peaks", "peak_sum"))
    return (
        counts.groupBy("genre_name", "price")
        .agg(*sums)
        .where("games <> 0 OR peaks <> 0 OR peak_sum <> 0")
    )

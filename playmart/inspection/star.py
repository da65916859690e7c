"""Jobs that expose individual star schema joins and simple aggregates for validating the views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.games.catalog import (
    SCORE_COLUMNS,
    SOURCE_ORDER,
    explode_genres,
    read_games,
    read_later_snapshot,
)
from playmart.operators.dimensions import (
    find_first_occurrences,
    assign_first_seen_keys,
    assign_sorted_keys,
)
from playmart.operators.ranking import number_rows
from playmart.operators.skew import join_lookup
from playmart.plans.views import build_star_schema
from playmart.registry import job
from playmart.sources.staged_exports import read_staged
from playmart.storage.scratch import materialize
from playmart.warehouse.merging import merge_records


def _read_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    companies = F.posexplode(F.concat("developers", "publishers")).alias(
        "place", "company_name"
    )
    return read_games(spark, data_dir).select(*SOURCE_ORDER, companies)


@job
def later_publisher_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the existing publisher key for each game in the later snapshot; new publishers get null."""
    publishers = build_star_schema(spark, data_dir, "dim_publishers")["dim_publishers"]
    games = materialize(
        read_later_snapshot(spark, data_dir).select("game_id", "publisher_name")
    )
    return join_lookup(games, publishers, ["publisher_name"], "left").select(
        *games.columns, "publisher_id"
    )


@job
def dashboard_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dashboard's games: those with a match in the date, developer and publisher dimensions."""
    dimensions = {
        "date_id": "dim_date",
        "developer_id": "dim_developers",
        "publisher_id": "dim_publishers",
    }
    star = build_star_schema(
        spark, data_dir, "fact_game_statistics", *dimensions.values()
    )
    games = fact = materialize(
        star["fact_game_statistics"].select("game_id", *dimensions)
    )
    for join_key, dimension in dimensions.items():
        games = join_lookup(games, star[dimension], [join_key], key_sample=fact)
    return games.select("game_id", "developer_name", "publisher_name", "release_date")


@job
def genre_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each genre's games with the price and peak concurrent users that the genre view aggregates."""
    star = build_star_schema(spark, data_dir, "dim_genres", "bridge_game_genres")
    game_genres = join_lookup(
        star["bridge_game_genres"], star["dim_genres"], ["genre_id"]
    )
    return game_genres.join(star["fact_game_statistics"], "game_id").select(
        "genre_name", "game_id", "price", "peak_ccu"
    )


@job
def exported_game_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the genres of every game in the merged exports; a game without any gets one row with a null genre."""
    tables = merge_records(
        read_staged(spark, data_dir, "dim_games", "dim_genres", "bridge_game_genres")
    ).tables
    game_genres = join_lookup(
        tables["bridge_game_genres"], tables["dim_genres"], ["genre_id"], "left"
    )
    return (
        tables["dim_games"]
        .join(game_genres, "game_id", "left")
        .select("game_id", "name", "genre_name")
    )


@job
def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each game's peak concurrent users and achievement count, plus its completion rate if enriched."""
    star = build_star_schema(spark, data_dir, "fact_achievements")
    games = star["fact_game_statistics"].join(
        star["fact_achievements"], "game_id", "left"
    )
    return games.select("game_id", "peak_ccu", "achievements", "avg_ach_pct")


@job
def earned_achievements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join both fact tables to compute the average achievements earned per player for each enriched game."""
    star = build_star_schema(spark, data_dir, "dim_games", "fact_achievements")
    games = (
        star["fact_achievements"]
        .join(star["fact_game_statistics"], "game_id")
        .join(star["dim_games"], "game_id")
    )
    return games.selectExpr(
        "game_id",
        "name AS game_name",
        "achievements * avg_ach_pct / 100 AS earned_per_player",
    )


@job
def company_debuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct company with the first game that credits it, in source order."""
    companies = find_first_occurrences(
        _read_credits(spark, data_dir), "company_name", SOURCE_ORDER
    )
    return companies.selectExpr(
        "company_name",
        "first_seen.game_id AS first_game_id",
        "use_count AS credit_count",
    )


@job
def company_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to all credited companies in first-seen order, including co-developers and co-publishers."""
    keys = assign_first_seen_keys(
        _read_credits(spark, data_dir),
        "company_name",
        "company_id",
        [*SOURCE_ORDER, "place"],
    )
    return keys.drop("use_count")


@job
def title_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the distinct titles in code-point order."""
    return assign_sorted_keys(
        read_games(spark, data_dir), "name", "title_no"
    ).withColumnRenamed("use_count", "game_count")


@job
def playtime_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all games by average playtime, descending with nulls first, to match the views' sort order."""
    games = read_games(spark, data_dir).select("game_id", "average_playtime_forever")
    return number_rows(
        games, [F.desc_nulls_first("average_playtime_forever"), "game_id"], "sort_pos"
    )


@job
def age_ratings_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count games by release year and required age, including groups for null years and ages."""
    games = read_games(spark, data_dir)
    return games.groupBy(
        F.year("release_date").alias("release_year"), "required_age"
    ).agg(F.count("*").alias("game_count"))


@job
def publishers_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count of primary publishers per genre."""
    by_genre = explode_genres(read_games(spark, data_dir), "publisher_name").groupBy(
        "genre_name"
    )
    return by_genre.agg(F.count_distinct("publisher_name").alias("publisher_count"))


@job
def scores_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average critic and user scores per genre, ignoring unrated games."""
    by_genre = explode_genres(read_games(spark, data_dir), *SCORE_COLUMNS).groupBy(
        "genre_name"
    )
    return by_genre.agg(
        *(F.avg(score).alias(f"avg_{score}") for score in SCORE_COLUMNS)
    )


@job
def reviews_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum positive and negative review counts per genre."""
    by_genre = explode_genres(
        read_games(spark, data_dir), "positive", "negative"
    ).groupBy("genre_name")
    return by_genre.agg(
        F.sum("positive").alias("total_positive"),
        F.sum("negative").alias("total_negative"),
    )


@job
def publisher_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each primary publisher's distinct genres as a comma-separated string, as the dashboard does for games."""
    by_publisher = explode_genres(
        read_games(spark, data_dir), "publisher_name"
    ).groupBy("publisher_name")
    return by_publisher.agg(
        F.array_join(F.sort_array(F.collect_set("genre_name")), ", ").alias("genres")
    )

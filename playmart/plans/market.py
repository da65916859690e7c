"""Analyses of the catalogue: genres, prices, publishers and developers.

A game is counted in full once per distinct genre, so metrics are not additive across genres.
"""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.functions.text import UNKNOWN, distinct_known_names
from playmart.games.catalog import popularity_order, explode_genres, read_games
from playmart.games.totals import subtotal_aggregates, totals
from playmart.operators.frames import global_aggregate
from playmart.operators.itemsets import mine_frequent_itemsets
from playmart.operators.ranking import top_per_group
from playmart.operators.sequences import SlicedSequences, max_before, sum_before
from playmart.operators.statistics import correlation, exact_quantiles, with_mean_ranks
from playmart.registry import job
from playmart.sources.inputs import read_input
from playmart.storage.scratch import checkpoint, resolve_output_folder
from playmart.storage.tables import replace_table

# Exclusive upper bounds of the paid price bands. Prices at or above the last bound fall in the top band.
PRICE_LIMITS = (5, 10, 20, 40)


@job
def top_games_per_genre(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """List each genre's most played games, with their share of the genre's players.

    Null peaks sort last and ties go to the lower id. The share is relative to all games in the genre, not just
    those returned.
    """
    games = explode_genres(
        read_games(spark, data_dir), "game_id", "name", "peak_ccu", "price"
    )
    genre_totals = games.groupBy("genre_name").agg(F.sum("peak_ccu").alias("audience"))
    top_games = top_per_group(games, ["genre_name"], popularity_order(), count).join(
        genre_totals, "genre_name"
    )
    return top_games.selectExpr(
        "genre_name",
        "rank_no",
        "game_id",
        "name AS game_name",
        "peak_ccu",
        "price",
        "try_divide(peak_ccu, audience) AS genre_share",
    )


@job
def price_popularity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson and Spearman correlations between price and peak concurrent players per genre.

    A few outliers dominate `pearson`; `spearman` is rank-based and more robust. Both are null if the
    genre's prices or peaks are all equal.
    """
    games = explode_genres(
        read_games(spark, data_dir).dropna(subset=["price", "peak_ccu"]),
        "price",
        "peak_ccu",
        "game_id",
    )
    ranked = with_mean_ranks(
        games, ["genre_name"], {"price_rank": "price", "peak_rank": "peak_ccu"}
    )
    return ranked.groupBy("genre_name").agg(
        F.count("*").alias("game_count"),
        correlation("price", "peak_ccu").alias("pearson"),
        correlation("price_rank", "peak_rank").alias("spearman"),
    )


@job
def price_band_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare player counts and play time across price bands, with exact quantiles of `peak_ccu`.

    Free games have their own band, and null or negative prices fall in the `unknown` band.
    """
    price = F.col("price")
    band = F.when(price.isNull() | (price < 0), "unknown").when(price == 0, "free")
    for limit in PRICE_LIMITS:
        band = band.when(price < limit, f"under_{limit}")
    games = read_input(spark, data_dir, "raw_games").withColumn(
        "price_band", band.otherwise(f"from_{PRICE_LIMITS[-1]}")
    )
    band_stats = games.groupBy("price_band").agg(
        F.count("*").alias("game_count"),
        F.sum("peak_ccu").alias("total_peak_ccu"),
        F.avg("average_playtime_forever").alias("avg_playtime"),
    )
    quantiles = exact_quantiles(
        games, ["price_band"], "peak_ccu", {"median_peak_ccu": 0.5, "p90_peak_ccu": 0.9}
    )
    return band_stats.join(quantiles, "price_band", "left").select(
        "price_band",
        "game_count",
        "total_peak_ccu",
        "median_peak_ccu",
        "p90_peak_ccu",
        "avg_playtime",
    )


@job
def release_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate releases by genre and year: count, average price, share of the year and year-over-year growth.

    `year_share` is relative to all games released that year. `growth` is null if the genre had no release in the
    previous calendar year. Games without a release date are excluded.
    """
    games = read_games(spark, data_dir).withColumn(
        "release_year", F.year("release_date")
    )
    yearly_counts = games.groupBy("release_year").agg(F.count("*").alias("released"))
    genre_years = (
        explode_genres(games, "release_year", "price")
        .groupBy("genre_name", "release_year")
        .agg(F.count("*").alias("game_count"), F.avg("price").alias("avg_price"))
    )
    genre_window = Window.partitionBy("genre_name").orderBy("release_year")
    game_count = F.col("game_count")
    return genre_years.join(yearly_counts, "release_year").select(
        *genre_years.columns,
        (game_count / F.col("released")).alias("year_share"),
        (
            game_count / F.sum(game_count).over(genre_window.rangeBetween(-1, -1)) - 1
        ).alias("growth"),
        F.sum(game_count).over(genre_window).alias("running_count"),
    )


@job
def dashboard_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `dashboard_cube`: totals for every combination of genre, publisher and release year.

    Rolling up genres would double-count multi-genre games. Instead, each game gets an extra null genre
    meaning "all genres", and only publisher and year are rolled up. `grouping_level` is a bitmask:
    4 for all genres, 2 for all publishers and 1 for all years.
    """
    games = read_games(spark, data_dir).withColumn(
        "genres", F.array_append("genres", F.lit(None).cast("string"))
    )
    genre, publisher, year = dimensions = (
        "genre_name",
        "publisher_name",
        "release_year",
    )
    subtotals = (
        explode_genres(
            games, publisher, F.year("release_date").alias(year), "price", "peak_ccu"
        )
        .groupBy(*dimensions)
        .agg(*subtotal_aggregates())
    )
    cube = subtotals.groupingSets(
        [dimensions, (genre, publisher), (genre, year), (genre,)], *dimensions
    )
    cube = cube.agg(F.grouping_id().alias("rolled_up"), *totals())
    grouping_level = F.expr(
        "int(rolled_up) + IF(genre_name IS NULL, 4, 0) AS grouping_level"
    )
    return replace_table(
        cube.select(grouping_level, "*").drop("rolled_up"),
        f"{resolve_output_folder(spark, output_dir)}/dashboard_cube",
    )


@job
def publisher_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all publishers by player count, with a cumulative share that shows market concentration.

    A publisher's player count is the sum of `peak_ccu` over its games. Ties are broken by name.
    """
    publishers = (
        read_games(spark, data_dir)
        .groupBy("publisher_name")
        .agg(
            F.count("*").alias("game_count"),
            F.count_distinct("developer_name").alias("developer_count"),
            F.zeroifnull(F.sum("peak_ccu")).alias("total_peak_ccu"),
        )
    )
    players = F.col("total_peak_ccu")
    ranking = SlicedSequences.by_order(
        publishers, [], [players.desc(), "publisher_name"]
    )
    market_total = global_aggregate(ranking.rows, F.sum(players))
    return ranking.scan(
        ahead=sum_before(F.lit(1)), players_ahead=sum_before(players)
    ).rows.select(
        "publisher_name",
        (F.col("ahead") + 1).alias("rank_no"),
        "game_count",
        "developer_count",
        players,
        F.try_divide(players, market_total).alias("player_share"),
        F.try_divide(F.col("players_ahead") + players, market_total).alias(
            "running_share"
        ),
    )


@job
def developer_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each game that has a release date with its developer's earlier releases.

    `is_new_best` flags a peak above that of every earlier release. Same-day releases are ordered by id, and games
    with an unknown developer are excluded.
    """
    games = read_games(spark, data_dir).select(
        "game_id", "developer_name", "release_date", "peak_ccu"
    )
    eligible_games = games.where(
        F.isnotnull("release_date") & (F.col("developer_name") != UNKNOWN)
    )
    releases = SlicedSequences.by_order(
        eligible_games, ["developer_name"], ["release_date", "game_id"]
    ).scan(
        earlier=sum_before(F.lit(1)),
        previous_date=max_before(F.col("release_date")),
        best_earlier_peak=max_before(F.col("peak_ccu")),
    )
    return releases.rows.selectExpr(
        "game_id",
        "developer_name",
        "earlier + 1 AS release_no",
        "datediff(release_date, previous_date) AS days_since_previous",
        "best_earlier_peak",
        "coalesce(peak_ccu > best_earlier_peak, false) AS is_new_best",
    )


@job
def genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence count, lift and average peak player count for each genre pair.

    Games are pre-aggregated by genre list, so pairs are generated only once per distinct list.
    """
    genre_sets = checkpoint(
        read_games(spark, data_dir)
        .groupBy(distinct_known_names("genres").alias("genres"))
        .agg(
            F.count("*").alias("games"),
            F.sum("peak_ccu").alias("peak_sum"),
            F.count("peak_ccu").alias("peaks"),
        )
    ).where("size(genres) > 0")
    genre_counts = (
        genre_sets.selectExpr("explode(genres) AS genre", "games")
        .groupBy("genre")
        .sum("games")
    )
    pairs = (
        genre_sets.select("*", F.posexplode("genres").alias("place", "genre_a"))
        .withColumn(
            "genre_b", F.expr("explode(slice(genres, place + 2, size(genres)))")
        )
        .groupBy("genre_a", "genre_b")
        .agg(
            F.sum("games").alias("game_count"),
            F.try_divide(F.sum("peak_sum"), F.sum("peaks")).alias("avg_peak_ccu"),
        )
        .join(genre_counts.toDF("genre_a", "games_a"), "genre_a")
        .join(genre_counts.toDF("genre_b", "games_b"), "genre_b")
    )
    lift = (
        F.col("game_count").cast("double")
        * global_aggregate(genre_sets, F.sum("games"))
        / F.expr("double(games_a) * games_b")
    )
    return pairs.select(
        "genre_a", "genre_b", "game_count", lift.alias("lift"), "avg_peak_ccu"
    )


@job
def frequent_genre_sets(
    spark: SparkSession, data_dir: str, min_games: int = 5, one_in: int = 200
) -> DataFrame:
    """Mine frequent genre itemsets and compute their average price.

    Minimum support is the larger of `min_games` and 1/`one_in` of all games. A game supports every subset
    of its genres. The unknown genre is excluded.
    """
    games = read_games(spark, data_dir)
    baskets = (
        games.groupBy(distinct_known_names("genres").alias("genres"))
        .agg(*subtotal_aggregates())
        .drop("peak_sum")
    )
    itemsets = mine_frequent_itemsets(
        baskets, "genres", "games", max(min_games, math.ceil(games.count() / one_in))
    )
    return itemsets.selectExpr(
        "array_join(itemset, '|') AS genre_set",
        "size(itemset) AS set_size",
        "games AS game_count",
        "try_divide(price_sum, priced) AS avg_price",
    )

"""The four analytical views, as Spark SQL templates with `{table}` placeholders.

They assume key uniqueness and referential integrity, which every loader validates.
Global ranks and hot keys can't be computed at scale in plain SQL, so they are precomputed in `SUPPORT_TABLES`.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.concurrency import map_concurrently
from playmart.operators.frames import global_aggregate
from playmart.operators.ranking import number_rows
from playmart.operators.skew import max_shard_count
from playmart.storage.scratch import materialize

Tables = Mapping[str, DataFrame]


def _rank_games(fact: DataFrame, measure: str) -> DataFrame:
    """Return `(game_id, sort_pos)` ranked by `measure` descending, nulls first, then by id, in one range shuffle."""
    ranked = number_rows(
        fact.select("game_id", measure),
        [F.desc_nulls_first(measure), "game_id"],
        "sort_pos",
    )
    return ranked.drop(measure)


def _compute_popularity_ranks(tables: Tables) -> DataFrame:
    return _rank_games(tables["fact_game_statistics"], "peak_ccu")


def _compute_achievement_ranks(tables: Tables) -> DataFrame:
    matched_achievements = tables["fact_achievements"].join(
        tables["fact_game_statistics"].select("game_id"), "game_id"
    )
    return _rank_games(matched_achievements, "avg_ach_pct")


def _find_hot_keys(tables: Tables) -> DataFrame:
    """Return `(key_name, member_id, shards)` for the dimension keys that have too many games for one task.

    With P shuffle partitions, each has over 1/(16P) of the references across all four foreign keys. There are
    thus fewer than 16P at any scale, so they can be broadcast. They never affect a view's results.
    """
    foreign_keys = {
        "fact_game_statistics": ["date_id", "developer_id", "publisher_id"],
        "bridge_game_genres": ["genre_id"],
    }
    fact, bridge = (
        tables[name].unpivot([], columns, "key_name", "member_id")
        for name, columns in foreign_keys.items()
    )
    key_counts = fact.union(bridge).groupBy("key_name", "member_id").count()
    shard_count = F.ceil(
        F.try_divide("count", global_aggregate(key_counts, F.sum("count")))
        * 4
        * max_shard_count(key_counts.sparkSession)
    )
    return key_counts.select(
        "key_name", "member_id", shard_count.alias("shards")
    ).where("shards > 1")


SUPPORT_TABLES: dict[str, Callable[[Tables], DataFrame]] = {
    "popularity_ranks": _compute_popularity_ranks,
    "achievement_ranks": _compute_achievement_ranks,
    "hot_members": _find_hot_keys,
}


def _build_salted_join_sql(source: str, dimension: str, join_key: str) -> str:
    """Build SQL joining `source` to a dimension, salting hot keys and replicating their dimension rows per shard."""
    hot_keys_sql = f"(SELECT member_id AS {join_key}, shards FROM {{hot_members}} WHERE key_name = '{join_key}') AS hot"
    return f"""
        SELECT * EXCEPT (shard)
        FROM (SELECT /*+ BROADCAST(hot) */ * EXCEPT (shards), pmod(xxhash64(game_id), nvl(shards, 1)) AS shard
              FROM {source} LEFT JOIN {hot_keys_sql} USING ({join_key}))
        JOIN (SELECT /*+ BROADCAST(hot) */ * EXCEPT (shards), explode(sequence(0, nvl(shards, 1) - 1)) AS shard
              FROM {{{dimension}}} LEFT JOIN {hot_keys_sql} USING ({join_key}))
        USING ({join_key}, shard)
    """


# Games without a release date are excluded. `game_id` is not a grouping key, so otherwise identical games
# collapse into one row with their genres combined.
DASHBOARD_SQL = f"""
    WITH dated AS ({_build_salted_join_sql("{fact_game_statistics}", "dim_date", "date_id")}),
    developed AS ({_build_salted_join_sql("dated", "dim_developers", "developer_id")}),
    published AS ({_build_salted_join_sql("developed", "dim_publishers", "publisher_id")}),
    game_genres AS (
        SELECT game_id, collect_list(genre_name) AS genre_names
        FROM ({_build_salted_join_sql("{bridge_game_genres}", "dim_genres", "genre_id")})
        GROUP BY game_id
    )
    SELECT name AS game_name, developer_name, publisher_name,
           release_date, release_year, release_month, release_day,
           IF(count(genre_names) > 0,
              array_join(sort_array(array_distinct(flatten(collect_set(genre_names)))), ', '), NULL) AS genres,
           price, achievements, peak_ccu, average_playtime_forever, discount, avg_ach_pct
    FROM published
    JOIN {{dim_games}} USING (game_id)
    LEFT JOIN game_genres USING (game_id)
    LEFT JOIN {{fact_achievements}} USING (game_id)
    GROUP BY ALL
"""

# A game counts fully in each of its genres. Only the aggregated rows, one per genre, are ranked.
GENRES_SQL = """
    WITH totals AS (
        SELECT genre_id, count(*) AS game_count, avg(price) AS avg_price,
               sum(peak_ccu) AS total_peak_ccu, avg(avg_ach_pct) AS avg_achievement_pct
        FROM {bridge_game_genres}
        JOIN {fact_game_statistics} USING (game_id)
        LEFT JOIN {fact_achievements} USING (game_id)
        GROUP BY genre_id
    )
    SELECT genre_name, game_count, avg_price, total_peak_ccu, avg_achievement_pct,
           bigint(row_number() OVER (ORDER BY total_peak_ccu DESC NULLS FIRST, genre_name)) AS sort_pos
    FROM totals JOIN {dim_genres} USING (genre_id)
    ORDER BY sort_pos
"""

POPULARITY_SQL = """
    SELECT sort_pos, name AS game_name, peak_ccu, average_playtime_forever, price
    FROM {popularity_ranks}
    JOIN {fact_game_statistics} USING (game_id)
    JOIN {dim_games} USING (game_id)
    ORDER BY sort_pos
"""

ACHIEVEMENTS_SQL = """
    SELECT sort_pos, name AS game_name, avg_ach_pct, achievements, average_playtime_forever, peak_ccu
    FROM {achievement_ranks}
    JOIN {fact_achievements} USING (game_id)
    JOIN {fact_game_statistics} USING (game_id)
    JOIN {dim_games} USING (game_id)
    ORDER BY sort_pos
"""

VIEWS = {
    "dashboard_view": DASHBOARD_SQL,
    "genre_view": GENRES_SQL,
    "popularity_view": POPULARITY_SQL,
    "achievements_view": ACHIEVEMENTS_SQL,
}


def materialize_view_inputs(
    spark: SparkSession, tables: Tables
) -> dict[str, DataFrame]:
    """Materialize the tables so that view queries don't rerun the cleaning. Drop descriptions, which no view uses."""
    return map_concurrently(
        spark, lambda name: materialize(tables[name].drop("about_the_game")), tables
    )


def query_view(spark: SparkSession, name: str, tables: Tables) -> DataFrame:
    """Run a view's query against warehouse tables given as DataFrames."""
    support_tables = {
        table_name: materialize(build(tables))
        for table_name, build in SUPPORT_TABLES.items()
        if table_name in VIEWS[name]
    }
    return spark.sql(VIEWS[name], **tables, **support_tables)


def register_temp_view(spark: SparkSession, name: str, tables: Tables) -> DataFrame:
    """Register the result of `query_view` as a temp view under the view's name, and return it."""
    query_view(spark, name, tables).createOrReplaceTempView(name)
    return spark.table(name)

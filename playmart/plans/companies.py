"""Graph analysis of developers and publishers, and fuzzy matching of their names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.concurrency import run_concurrently
from playmart.functions.text import UNKNOWN, distinct_known_names
from playmart.games.catalog import read_games
from playmart.operators.components import with_components
from playmart.operators.similarity import find_one_edit_edges
from playmart.operators.skew import join_summary
from playmart.operators.teams import TeamNetwork
from playmart.registry import job
from playmart.storage.scratch import materialize


def build_credit_teams(games_df: DataFrame) -> DataFrame:
    """Return each distinct set of credited developers and publishers (`members`) with its game count (`weight`)."""
    credited_companies = distinct_known_names(F.concat("developers", "publishers"))
    return games_df.groupBy(credited_companies.alias("members")).agg(
        F.count("*").alias("weight")
    )


@job
def company_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of companies linked by shared games.

    Linking each of a game's companies to the first one yields the same components as linking all pairs.
    """
    teams_df = materialize(build_credit_teams(read_games(spark, data_dir)))
    memberships_df = teams_df.selectExpr(
        "get(members, 0) AS first", "weight", "explode(members) AS company_name"
    )
    companies_df = memberships_df.groupBy("company_name").agg(
        F.expr("sum(IF(company_name = first, weight, 0)) AS games_led")
    )
    labelled_df = materialize(
        with_components(
            companies_df, "company_name", memberships_df.select("company_name", "first")
        )
    )
    groups_df = labelled_df.groupBy("component").agg(
        F.min("company_name").alias("group_name"),
        F.count("*").alias("group_size"),
        F.sum("games_led").alias("group_games"),
    )
    return join_summary(
        labelled_df, materialize(groups_df), ["component"], "group_size"
    ).drop("component", "games_led")


@job
def company_influence(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each company's PageRank centrality, with edges weighted by the number of shared games.

    Developers and publishers credited on the same game are partners. Companies without a partner
    are excluded, and the remaining scores sum to 1.
    """
    network = TeamNetwork(build_credit_teams(read_games(spark, data_dir)))
    partner_counts_df, scores_df = run_concurrently(
        spark, network.partner_counts, lambda: network.page_rank(iterations, damping)
    )
    return partner_counts_df.join(scores_df, "member").selectExpr(
        "member AS company_name", "partner_count", "score AS influence"
    )


@job
def developer_name_clusters(
    spark: SparkSession, data_dir: str, min_fuzzy_length: int = 8
) -> DataFrame:
    """Cluster developer name variants and map each to the most frequent spelling.

    Names are normalised to lowercase letters and digits. They match if equal, or if both have at least
    `min_fuzzy_length` characters and an edit distance of 1.
    """
    games_df = read_games(spark, data_dir).where(F.col("developer_name") != UNKNOWN)
    normalized_name = F.regexp_replace(
        F.lower("developer_name"), r"[^\p{L}\p{Nd}]+", ""
    )
    names_df = (
        games_df.groupBy("developer_name")
        .agg(F.count("*").alias("game_count"))
        .withColumn("plain", normalized_name)
    )
    # A name without letters or digits gets its own cluster; the '#' prefix avoids collisions with normalised names.
    names_df = materialize(names_df).withColumn(
        "form", F.expr("IF(plain = '', concat('#', developer_name), plain)")
    )
    edges_df = find_one_edit_edges(
        names_df.select("plain").where(F.length("plain") >= min_fuzzy_length).distinct()
    )
    labelled_df = materialize(
        with_components(names_df, "form", edges_df).select(
            "developer_name", "game_count", "component"
        )
    )
    clusters_df = labelled_df.groupBy("component").agg(
        F.min_by(
            "developer_name", F.struct(-F.col("game_count"), "developer_name")
        ).alias("main_name"),
        F.count("*").alias("cluster_size"),
    )
    return join_summary(
        labelled_df, materialize(clusters_df), ["component"], "cluster_size"
    ).drop("component")

"""Metrics on the collaboration graph in which every pair of members of a team are partners (neighbors).

A team is a row with `members`, an array without duplicates, and a `weight`. The weight of an edge is the
sum of the weights of the teams its two members share. A team of k members implies about k^2/2 edges, so
the metrics are computed from its k membership rows instead.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.skew import join_summary, plan_summary_join
from playmart.storage.scratch import IterationCheckpoint, materialize

_ITERATIONS_PER_CHECKPOINT = 4


class TeamNetwork:
    """Members with at least one partner and their team memberships, materialized with numeric IDs."""

    def __init__(self, teams_df: DataFrame) -> None:
        multi_member_df = teams_df.where("size(members) > 1").withColumn(
            "team", F.monotonically_increasing_id()
        )
        memberships_df = materialize(multi_member_df).selectExpr(
            "team", "weight", "size(members) AS size", "explode(members) AS member"
        )
        members_df = memberships_df.groupBy("member").agg(
            F.count("*").alias("seat_count"),
            F.expr("sum(weight * (size - 1)) AS strength"),
            F.max(F.struct("size", "team")).alias("largest"),
            # A 128-bit fingerprint of the member's set of teams, which avoids collecting them into a list.
            F.array(
                *(F.bit_xor(F.xxhash64(F.lit(seed), "team")) for seed in (0, 1))
            ).alias("teams"),
        )
        self._members = materialize(
            members_df.withColumn("id", F.monotonically_increasing_id())
        )
        self._seats = materialize(
            join_summary(memberships_df, self._members, ["member"], "seat_count").drop(
                "member"
            )
        )

    def partner_counts(self) -> DataFrame:
        """Return each `member` with its exact `partner_count` (degree).

        Members with identical sets of teams are grouped under one representative. Its largest team is
        counted by size alone, and only its other teams are expanded to find additional partners. This
        avoids generating all member pairs of very large teams, even when they overlap.
        """
        by_teams = self._members.groupBy("teams", "seat_count", "largest")
        member_groups_df = materialize(
            by_teams.agg(F.min("id").alias("id"), F.count("*").alias("alike"))
        )
        representatives_df = member_groups_df.select("id", "alike", "seat_count")
        memberships_df = materialize(
            join_summary(
                self._seats.select("team", "id", "largest"),
                representatives_df,
                ["id"],
                "seat_count",
            )
        )
        partners_df = memberships_df.selectExpr("team", "id AS partner", "alike")
        other_teams_df = memberships_df.where("team <> largest.team").selectExpr(
            "id", "team", "largest.team AS home"
        )
        candidates_df = (
            other_teams_df.join(partners_df, "team")
            .selectExpr("id", "home AS team", "partner", "alike")
            .distinct()
        )
        extra_counts_df = (
            candidates_df.join(partners_df, ["team", "partner"], "left_anti")
            .groupBy("id")
            .agg(F.sum("alike").alias("more"))
        )
        group_counts_df = member_groups_df.join(
            extra_counts_df, "id", "left"
        ).selectExpr(
            "teams", "alike", "largest.size - 1 + coalesce(more, 0) AS partner_count"
        )
        member_counts_df = join_summary(
            self._members.select("member", "teams"),
            materialize(group_counts_df),
            ["teams"],
            "alike",
        )
        return member_counts_df.select("member", "partner_count")

    def page_rank(self, iterations: int, damping: float) -> DataFrame:
        """Return each `member` with its weighted PageRank `score`; the scores sum to 1.

        A member's contribution is its score divided by its weighted degree. From each team, it receives
        the sum of the other members' contributions, scaled by the team's weight.
        """
        uniform_score = 1 / max(self._members.count(), 1)
        memberships_df = self._seats.select("id", "team", "weight", "strength")
        join_scores = plan_summary_join(
            memberships_df,
            self._members.select("id", "seat_count", "strength"),
            ["id"],
            "seat_count",
        )
        scores_df = self._members.select("id", F.lit(uniform_score).alias("score"))
        contribution = F.col("score") / F.col("strength")
        incoming = (
            F.col("weight")
            * (F.sum(contribution).over(Window.partitionBy("team")) - contribution)
        ).alias("received")
        new_score = ((1 - damping) * uniform_score + damping * F.sum("received")).alias(
            "score"
        )
        checkpointer = IterationCheckpoint()
        for iteration in range(1, iterations + 1):
            scores_df = (
                join_scores(scores_df)
                .select("id", incoming)
                .groupBy("id")
                .agg(new_score)
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
                scores_df = checkpointer.store(scores_df)
        return scores_df.join(self._members.select("id", "member"), "id").select(
            "member", "score"
        )

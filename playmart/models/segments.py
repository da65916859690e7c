"""Market segmentation with k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.registry import job
from playmart.sources.inputs import read_input
from playmart.storage.scratch import checkpoint

FEATURE_COLUMNS = ("price", "peak_ccu", "average_playtime_forever", "achievements")


def _standardise_features(points: DataFrame) -> DataFrame:
    """Scale each feature to zero mean and unit variance. Constant features become 0."""
    feature_stats = points.selectExpr(
        *(
            f"IF(min({name}) < max({name}), array(avg({name}), stddev_pop({name})), NULL)"
            for name in FEATURE_COLUMNS
        )
    ).first()
    return points.withColumns(
        {
            name: (F.col(name) - stats[0]) / stats[1] if stats else F.lit(0.0)
            for name, stats in zip(FEATURE_COLUMNS, feature_stats)
        }
    )


@job
def segment_games(
    spark: SparkSession, data_dir: str, segments: int = 8, seed: int = 1
) -> DataFrame:
    """Cluster games with k-means on log-transformed price, peak players, playtime and achievements.

    `distance` is the Euclidean distance to the segment's centroid; lower values mean a more typical game.
    """
    valid_games = read_input(spark, data_dir, "raw_games").where(
        " AND ".join(f"{name} >= 0" for name in FEATURE_COLUMNS)
    )
    points = checkpoint(
        _standardise_features(
            valid_games.select(
                "game_id", *(F.log1p(name).alias(name) for name in FEATURE_COLUMNS)
            )
        )
    )
    points = points.withColumn("features", array_to_vector(F.array(*FEATURE_COLUMNS)))
    # MLlib's k-means needs at least two distinct points.
    if points.where(" OR ".join(f"{name} <> 0" for name in FEATURE_COLUMNS)).isEmpty():
        clustered = points.withColumn("prediction", F.lit(0))
    else:
        clustered = (
            KMeans(k=segments, seed=seed, maxIter=50, tol=0.01)
            .fit(points)
            .transform(points)
        )
    centroids = clustered.groupBy("prediction").agg(
        *(F.avg(name).alias(f"mean_{name}") for name in FEATURE_COLUMNS)
    )
    squared_distance = " + ".join(
        f"pow({name} - mean_{name}, 2)" for name in FEATURE_COLUMNS
    )
    return clustered.join(F.broadcast(centroids), "prediction").selectExpr(
        "game_id",
        "prediction + 1 AS segment_id",
        f"sqrt({squared_distance}) AS distance",
    )

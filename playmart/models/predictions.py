"""Models that train on older releases and then score every game."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.functions.text import UNKNOWN, distinct_known_names
from playmart.games.catalog import read_games
from playmart.models.features import (
    FIRST_HELD_OUT_YEAR,
    non_negative_amount,
    magnitude_features,
    is_training_row,
)
from playmart.models.naive_bayes import predict_labels
from playmart.registry import job
from playmart.storage.scratch import checkpoint, materialize

HIT_PLAYER_THRESHOLD = 10


@job
def predict_hits(
    spark: SparkSession, data_dir: str, before_year: int = FIRST_HELD_OUT_YEAR
) -> DataFrame:
    """Predict each game's probability of reaching ten concurrent players, using features known at release.

    The model is a logistic regression on price, achievements, required age and genres. Identical training
    examples are aggregated into one weighted row, so duplicates do not add to the cost of each iteration.
    If the training set has only one class, every game gets its hit rate (0 or 1).
    """
    numeric_cols = ("price", "achievements", "required_age")
    features = magnitude_features(*numeric_cols)
    genre_hasher = HashingTF(
        inputCol="genres", outputCol="genre_flags", numFeatures=2048, binary=True
    )
    assembler = VectorAssembler(
        inputCols=[*features, "genre_flags"], outputCol="features"
    )

    def with_features(df: DataFrame) -> DataFrame:
        return assembler.transform(genre_hasher.transform(df.withColumns(features)))

    games = read_games(spark, data_dir).withColumn(
        "in_training", is_training_row(F.isnotnull("peak_ccu"), before_year)
    )
    label = (F.col("peak_ccu") >= HIT_PLAYER_THRESHOLD).cast("double").alias("label")
    training_df = checkpoint(
        games.where("in_training").groupBy(*numeric_cols, "genres", label).count()
    )
    hit_rate = (
        training_df.selectExpr("sum(label * count) / sum(count)").first()[0] or 0.0
    )
    probability = F.lit(hit_rate)
    if 0 < hit_rate < 1:
        model = LogisticRegression(
            weightCol="count", regParam=0.01, maxIter=50, tol=1e-4
        ).fit(with_features(training_df))
        games = model.transform(with_features(games))
        probability = vector_to_array("probability")[1]
    return games.select("game_id", "in_training", probability.alias("hit_probability"))


@job
def impute_critic_scores(
    spark: SparkSession, data_dir: str, before_year: int = FIRST_HELD_OUT_YEAR
) -> DataFrame:
    """Estimate a critic score for every game, since most games have none.

    The model is a ridge regression whose main feature is the balance of positive and negative user reviews.
    That balance is noisy when there are few reviews, so it is shrunk towards zero.
    """
    smoothed_review_count = (
        non_negative_amount("positive") + non_negative_amount("negative") + 2
    )
    has_review_counts = F.isnotnull("positive") & F.isnotnull("negative")
    balance = F.when(
        has_review_counts,
        (non_negative_amount("positive") - non_negative_amount("negative"))
        / smoothed_review_count,
    )
    features = {
        "review_balance": F.zeroifnull(balance),
        "review_doubt": F.when(balance.isNull(), 1.0).otherwise(
            2 / smoothed_review_count
        ),
        **{
            f"log_{name}": F.log1p(non_negative_amount(name))
            for name in ("price", "peak_ccu", "average_playtime_forever")
        },
    }
    games = read_games(spark, data_dir).withColumnRenamed(
        "metacritic_score", "known_score"
    )
    games = games.withColumns(
        {
            "in_training": is_training_row(F.isnotnull("known_score"), before_year),
            **features,
        }
    )
    games = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        games
    )
    training_df = games.where("in_training")
    estimate = F.lit(None).cast("double")
    if not training_df.isEmpty():
        games = (
            LinearRegression(labelCol="known_score", regParam=0.1)
            .fit(training_df)
            .transform(games)
        )
        estimate = F.expr("least(greatest(prediction, 1D), 100D)")
    return games.select(
        "game_id", "known_score", "in_training", estimate.alias("estimated_score")
    )


@job
def suggest_missing_genres(
    spark: SparkSession, data_dir: str, before_year: int = FIRST_HELD_OUT_YEAR
) -> DataFrame:
    """Predict a genre from each description, so that games with an Unknown genre can be classified.

    The model is naive Bayes over all words in the description. A game is a training example for each of its genres.
    """
    words = F.regexp_extract_all(
        F.lower("about_the_game"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    games = materialize(
        read_games(spark, data_dir)
        .where(F.col("about_the_game") != UNKNOWN)
        .withColumns({"labels": distinct_known_names("genres"), "words": words})
        .withColumn("has_genre", F.size("labels") > 0)
        .withColumn("in_training", is_training_row(F.col("has_genre"), before_year))
        .select("game_id", "words", "labels", "has_genre", "in_training")
    )
    predictions = games.join(
        predict_labels(games.where("in_training"), games, "game_id"), "game_id"
    )
    return predictions.selectExpr(
        "game_id", "has_genre", "in_training", "label AS suggested_genre"
    )

"""Price elasticity of demand, measured by peak concurrent players."""

from pyspark.sql import DataFrame, SparkSession

from playmart.games.catalog import explode_genres, read_games
from playmart.operators.regression import ridge_by_group
from playmart.registry import job


@job
def price_demand_model(
    spark: SparkSession, data_dir: str, min_games: int = 10, penalty: float = 1.0
) -> DataFrame:
    """Fit a per-genre ridge regression of paid games' peak players on price, discount and achievements.

    Peak players and price are log-transformed, so `price_effect` can be interpreted as an elasticity.
    """
    paid_games = read_games(spark, data_dir).where(
        "price > 0 AND peak_ccu >= 0 AND discount >= 0 AND achievements >= 0"
    )
    training_df = paid_games.selectExpr(
        "genres",
        "log1p(peak_ccu) AS audience",
        "ln(price) AS price_effect",
        "discount * 0.01D AS discount_effect",
        "log1p(achievements) AS achievement_effect",
    )
    feature_cols = ["price_effect", "discount_effect", "achievement_effect"]
    models = ridge_by_group(
        explode_genres(training_df, "audience", *feature_cols),
        ["genre_name"],
        feature_cols,
        "audience",
        penalty,
    )
    return models.where(models.row_count >= min_games).withColumnRenamed(
        "row_count", "game_count"
    )

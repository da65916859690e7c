"""Game count, average price and total peak CCU, computed from additive subtotals that support rollups."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def subtotal_aggregates() -> list[Column]:
    """Return the expressions that aggregate game rows into subtotals."""
    return [
        F.count("*").alias("games"),
        F.sum("price").alias("price_sum"),
        F.count("price").alias("priced"),
        F.sum("peak_ccu").alias("peak_sum"),
    ]


def totals() -> list[Column]:
    """Return the expressions that roll subtotals up into `game_count`, `avg_price` and `total_peak_ccu`."""
    return [
        F.sum("games").alias("game_count"),
        F.try_divide(F.sum("price_sum"), F.sum("priced")).alias("avg_price"),
        F.sum("peak_sum").alias("total_peak_ccu"),
    ]

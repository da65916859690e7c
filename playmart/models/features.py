"""Feature expressions and the time-based split that excludes later releases from training."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_HELD_OUT_YEAR = 2023


def is_training_row(has_label: Column, before_year: int) -> Column:
    """Return whether a cleaned game has a label and was released before `before_year`. Never null."""
    return F.coalesce(has_label & (F.year("release_date") < before_year), F.lit(False))


def non_negative_amount(col_name: str) -> Column:
    """Return a count or price as a double, replacing null and negative values with 0."""
    return F.greatest(F.col(col_name), F.lit(0.0))


def magnitude_features(*col_names: str) -> dict[str, Column]:
    """Build three features for each long-tailed column: a log transform, a zero indicator and a null indicator."""
    features = {}
    for name in col_names:
        features[f"log_{name}"] = F.log1p(non_negative_amount(name))
        features[f"zero_{name}"] = F.expr(f"double({name} <=> 0)")
        features[f"missing_{name}"] = F.expr(f"double({name} IS NULL)")
    return features

"""Shared training helpers: a last-day holdout split, and linear regression scored as a column expression."""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_last_day(positions: DataFrame) -> Column:
    """Return a predicate for rows on the table's last day. Flights with such a row are held out from training."""
    last_day = positions.agg(F.max("day")).first()[0]
    return F.coalesce(F.col("day") == F.lit(last_day), F.lit(False))


def fit_linear(
    df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    weight: Column | None = None,
    intercept: bool = True,
) -> Column:
    """Fit weighted least squares to `df`, which must not be empty, and return the prediction as a column."""
    weighted = df.select(
        *feature_cols,
        label_col,
        (F.lit(1.0) if weight is None else weight).alias("weight")
    )
    training_data = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(weighted)
    model = LinearRegression(
        labelCol=label_col, weightCol="weight", fitIntercept=intercept
    ).fit(training_data)
    terms = (
        F.col(name) * float(coefficient)
        for name, coefficient in zip(feature_cols, model.coefficients.toArray())
    )
    return sum(terms, F.lit(model.intercept))

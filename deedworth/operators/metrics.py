"""Regression metrics for evaluating predictions against labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, try_divide, var_pop, when

from deedworth.functions.aggregates import correlation, varies
from deedworth.operators.clean import LABEL

PREDICTION = "prediction"
METRICS = ("mae", "mse", "rmse", "r2", "correlation")


def regression_metrics(
    df: DataFrame, by: Sequence[str] = (), **extra_metrics: Column
) -> DataFrame:
    """Return ``(*by, rows, mean_error)``, all ``METRICS`` and ``extra_metrics``. Only selected columns are computed.

    The error is the prediction minus the label. ``r2`` may be negative; for a constant label it is 1 if the fit is
    exact and 0 otherwise. All metrics are null for empty input.
    """
    label = col(LABEL)
    prediction = col(PREDICTION)
    error = prediction - label
    mse = avg(error * error)
    r2 = when(varies(label), 1 - try_divide(mse, var_pop(label))).otherwise(
        (mse == 0).cast("double")
    )
    return df.groupBy(*by).agg(
        count("*").alias("rows"),
        avg(error).alias("mean_error"),
        avg(F.abs(error)).alias("mae"),
        mse.alias("mse"),
        sqrt(mse).alias("rmse"),
        r2.alias("r2"),
        correlation(prediction, label).alias("correlation"),
        *(metric.alias(name) for name, metric in extra_metrics.items()),
    )


def rmse_where(condition: Column, prediction_col: str = PREDICTION) -> Column:
    """Return an aggregate expression for the RMSE of the rows matching ``condition``."""
    error = col(prediction_col) - col(LABEL)
    return sqrt(avg(when(condition, error * error)))


def summarise_metrics(predictions_df: DataFrame) -> dict[str, float | None]:
    """Collect R2, MAE, MSE and RMSE into a dict for reporting."""
    return (
        regression_metrics(predictions_df)
        .select("r2", "mae", "mse", "rmse")
        .first()
        .asDict()
    )

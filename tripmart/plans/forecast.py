"""Forecast of hourly demand from the calendar and the weather."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions import clock_literal, hour_of_day, iso_weekday

FORECAST_START = "2024-01-25 00:00:00"


def demand_features() -> Column:
    """Hour of day and day of week as indicators, whether it rains, how much, and the temperature."""
    hours = [(hour_of_day("hour") == h).cast("double") for h in range(1, 24)]
    days = [(iso_weekday("hour") == d).cast("double") for d in range(2, 8)]
    rain = F.col("precipitation")
    return array_to_vector(F.array(*hours, *days, (rain > 0).cast("double"), F.log1p(F.greatest(rain, F.lit(0.0))), "temperature"))


def forecast_demand(series: DataFrame, split: str = FORECAST_START) -> DataFrame:
    """Predicted trips of every complete hour from `split` on, learned from the hours before it.

    Effects multiply: the model is a Poisson regression with a logarithmic link. Its slight penalty on
    large weights keeps it solvable when an hour of day or a weekday never occurred. `usual` is the
    mean of the learned hours with the same hour of day, NULL if there are none. Without any hours to
    learn from, 0 trips are predicted.
    """
    rows = series.select("hour", "total_trips", demand_features().alias("features"))
    learned, ahead = (rows.where(side) for side in (F.col("hour") < clock_literal(split), F.col("hour") >= clock_literal(split)))
    usual = learned.groupBy(hour_of_day("hour").alias("clock")).agg(F.avg("total_trips").alias("usual"))
    if learned.isEmpty():
        predicted = ahead.withColumn("predicted", F.lit(0.0))
    else:
        model = GeneralizedLinearRegression(
            family="poisson", link="log", labelCol="total_trips", predictionCol="predicted", regParam=1e-4
        ).fit(learned)
        predicted = model.transform(ahead)
    joined = predicted.withColumn("clock", hour_of_day("hour")).join(usual, "clock", "left")
    return joined.select("hour", "total_trips", "predicted", "usual")


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """One row: mean absolute error of the model and of the usual demand, over hours that have both."""
    compared = forecast.where(F.col("usual").isNotNull())
    return compared.agg(
        F.count(F.lit(1)).alias("hours"),
        F.avg(F.abs(F.col("total_trips") - F.col("predicted"))).alias("model_error"),
        F.avg(F.abs(F.col("total_trips") - F.col("usual"))).alias("usual_error"),
    )

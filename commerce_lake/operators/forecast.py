"""Forecast of weekly units per category, so that sellers and couriers can plan ahead."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from commerce_lake.operators.models import Evaluation
from commerce_lake.session import checkpointed

log = logging.getLogger(__name__)

# The forecast is a learned mix of a category's mean units over these numbers of past weeks.
MEAN_WEEKS = (4, 13, 52)
FORECAST_WEEKS = 8


def week_of(at: Column) -> Column:
    """The Monday on or before a time."""
    return F.date_trunc("week", at).cast("date")


def weekly_units(items: DataFrame, until: dt.date) -> DataFrame:
    """Lines per category and week of purchase before the Monday `until`, with 0 for weeks without any.

    Every series starts in the first week of the whole table and ends in the last one
    before `until`. Lines without a category form a series of their own.
    """
    sold = (items.where(F.col("purchased_at") < F.lit(until).cast("timestamp_ntz"))
            .groupBy("category_en", week_of(F.col("purchased_at")).alias("week_start")).agg(F.count(F.lit(1)).alias("units")))
    sold = checkpointed(sold)
    last = until - dt.timedelta(days=7)
    start = sold.agg(F.min("week_start")).first()[0] or last
    weeks = F.sequence(F.lit(start), F.lit(last), F.expr("INTERVAL 7 DAYS"))
    # A category has one entry per calendar week.
    series = sold.groupBy("category_en").agg(F.map_from_entries(F.collect_list(F.struct("week_start", "units"))).alias("known"))
    return (series.select("category_en", "known", F.explode(weeks).alias("week_start"))
            .select("category_en", "week_start", F.coalesce(F.col("known")[F.col("week_start")], F.lit(0)).cast("double").alias("units")))


def demand_forecast(items: DataFrame, first_week: dt.date, model_path: str) -> tuple[DataFrame, Evaluation]:
    """Units of every category in each of the eight weeks from the Monday `first_week`.

    The model learns from lines bought before `first_week` only: for every past week, how
    the units of the eight weeks after it followed from the means before them. If the history
    is too short for that (less than two weeks), the longest mean is the forecast and no model is saved.
    The evaluation compares the forecast with what `items` holds for the forecast weeks,
    and with repeating each category's last known week.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    if first_week.weekday():
        raise ValueError(f"{first_week} is not a Monday")
    by_week = Window.partitionBy("category_en").orderBy("week_start")
    means = {f"mean_{n}": F.avg("units").over(by_week.rowsBetween(1 - n, 0)) for n in MEAN_WEEKS}
    coming = F.array(*[F.lead("units", ahead).over(by_week) for ahead in range(1, FORECAST_WEEKS + 1)])
    history = checkpointed(weekly_units(items, first_week).withColumns(means | {"coming": coming}))
    training = history.select(*means, F.explode("coming").alias("label")).where(F.col("label").isNotNull())
    latest = history.where(F.col("week_start") == F.lit(first_week - dt.timedelta(days=7)))
    if training.isEmpty():
        expected = latest.withColumn("prediction", F.col(f"mean_{MEAN_WEEKS[-1]}"))
    else:
        model = Pipeline(stages=[VectorAssembler(inputCols=list(means), outputCol="features"),
                                 LinearRegression(regParam=0.01, elasticNetParam=0.0)]).fit(training)
        model.write().overwrite().save(model_path)
        expected = model.transform(latest)
    weeks = F.array(*[F.lit(first_week + dt.timedelta(days=7 * ahead)) for ahead in range(FORECAST_WEEKS)])
    forecast = checkpointed(expected.select("category_en", F.explode(weeks).alias("week_start"),
                                            F.greatest("prediction", F.lit(0.0)).alias("units"), F.col("units").alias("last")))
    return forecast.drop("last"), _evaluated(forecast, items, first_week, model_path)


def _evaluated(forecast: DataFrame, items: DataFrame, first_week: dt.date, model_path: str) -> Evaluation:
    """Root mean squared errors of the forecast and of repeating the last known week."""
    end = first_week + dt.timedelta(days=7 * FORECAST_WEEKS)
    true = weekly_units(items.where(F.col("purchased_at") >= F.lit(first_week).cast("timestamp_ntz")), end)
    true = true.select(F.col("category_en").alias("category"), F.col("week_start").alias("week"), F.col("units").alias("sold"))
    same = F.col("category_en").eqNullSafe(F.col("category")) & (F.col("week_start") == F.col("week"))
    sold = F.coalesce("sold", F.lit(0.0))
    errors = forecast.join(true, same, "left").agg(
        F.sqrt(F.avg((F.col("units") - sold) ** 2)).alias("rmse"), F.sqrt(F.avg((F.col("last") - sold) ** 2)).alias("repeated")).first()
    found = Evaluation(model_path, {"rmse": errors["rmse"] or 0.0, "rmse_of_last_week_repeated": errors["repeated"] or 0.0})
    log.info("demand forecast: %s", found.metrics)
    return found

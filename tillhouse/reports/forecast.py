"""Forecast daily sales with a linear trend and day-of-week seasonality."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_diff,
    get,
    greatest,
    lit,
    regr_sxx,
    regr_sxy,
    unix_date,
    weekday,
)

from tillhouse.functions.arithmetic import money_sum
from tillhouse.models.gold import line_amount
from tillhouse.operators.series import date_spine_from_column
from tillhouse.storage.scratch import materialize

MIN_HISTORY_DAYS = 28


@dataclass(frozen=True)
class WeeklyTrend:
    """Linear sales model: `slope` times days since the Unix epoch, plus a weekday intercept (`levels`, Monday first)."""

    slope: float
    levels: list[float]

    def predict(self, date_col: str) -> Column:
        """Return predicted sales for the date in `date_col`, clipped to a minimum of 0."""
        return greatest(
            get(lit(self.levels), weekday(date_col)) + self.slope * unix_date(date_col),
            lit(0.0),
        )


def daily_sales(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return `actual_sales` for every `order_date` from the first order to the last, with 0 on days without orders."""
    amounts = items.groupBy("order_id").agg(F.sum(line_amount()).alias("amount"))
    per_order = orders.join(amounts, "order_id", "left")
    daily_totals = materialize(
        per_order.groupBy("order_date").agg(money_sum("amount").alias("actual_sales"))
    )
    return (
        date_spine_from_column(daily_totals, "order_date")
        .join(daily_totals, "order_date", "left")
        .fillna(0)
    )


def fit_weekly_trend(history: DataFrame) -> WeeklyTrend | None:
    """Fit by least squares from seven rows of weekday moments. Return None if the gap-free history is too short."""
    sales = col("actual_sales").cast("double")
    epoch_day = unix_date("order_date")
    moments = history.groupBy(weekday("order_date").alias("weekday")).agg(
        count("*").alias("days"),
        avg(epoch_day).alias("mean_time"),
        avg(sales).alias("mean_sales"),
        regr_sxx(sales, epoch_day).alias("sxx"),
        regr_sxy(sales, epoch_day).alias("sxy"),
    )
    weekday_stats = sorted(moments.collect())
    if sum(row.days for row in weekday_stats) < MIN_HISTORY_DAYS:
        return None
    slope = sum(row.sxy for row in weekday_stats) / sum(
        row.sxx for row in weekday_stats
    )
    return WeeklyTrend(
        slope, [row.mean_sales - slope * row.mean_time for row in weekday_stats]
    )


def backtest(series: DataFrame, holdout_days: int = 28) -> DataFrame:
    """Return the last `holdout_days` of a daily series with a `forecast` from a model fitted only on earlier days."""
    max_date = series.agg(F.max("order_date")).first()[0]
    is_holdout = date_diff(lit(max_date), "order_date") < holdout_days
    model = fit_weekly_trend(series.where(~is_holdout))
    if model is None:
        return series.limit(0).withColumn("forecast", lit(0.0))
    return series.where(is_holdout).withColumn("forecast", model.predict("order_date"))

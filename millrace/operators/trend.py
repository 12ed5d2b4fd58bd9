"""Least-squares fit of daily totals to a linear trend plus one intercept per weekday, for many series at once.

The fit has a closed form: centre the day numbers within each weekday, regress on them, and pass each weekday's line
through its mean. It needs only seven pairs of sums per series. Days without rows count as 0, so they do not
contribute to the sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    unix_date,
    zeroifnull,
)

from millrace.functions.sql import named

DAYS_PER_WEEK = 7
# With fewer than two of each weekday, some intercept would be fitted to a single day.
MIN_CALENDAR_DAYS = 2 * DAYS_PER_WEEK


def aggregate_by_weekday(
    df: DataFrame, key: str, date_col: str, amount_col: str
) -> DataFrame:
    """Compute the fit's sufficient statistics, in at most seven rows per key. Inputs must be non-null."""
    amounts = df.select(
        key, unix_date(date_col).alias("day"), col(amount_col).alias("amount")
    )
    aggs = {
        "total": "sum(amount)",
        "moment": "sum(amount * day)",
        "first_day": "min(day)",
        "last_day": "max(day)",
    }
    return amounts.groupBy(key, pmod("day", lit(DAYS_PER_WEEK)).alias("weekday")).agg(
        *named(aggs)
    )


def forecast_with_weekly_seasonality(
    weekday_sums: DataFrame, key: str, horizon_days: int
) -> DataFrame:
    """Return each key's ``forecast`` for every ``forecast_date`` in the horizon after the training period.

    The training period spans the dates of all keys. The result is empty if it is shorter than two weeks.
    """
    first, last = weekday_sums.selectExpr(
        "coalesce(min(first_day), 0)", "coalesce(max(last_day), 0)"
    ).first()
    days_by_weekday = [
        range(first + (weekday - first) % DAYS_PER_WEEK, last + 1, DAYS_PER_WEEK)
        for weekday in range(DAYS_PER_WEEK)
    ]
    sum_of_squares = sum(
        DAYS_PER_WEEK**2 * len(days) * (len(days) ** 2 - 1) / 12
        for days in days_by_weekday
    )
    weekday = col("weekday")
    day_count = lit([len(days) for days in days_by_weekday])[weekday]
    # Doubling the mean day makes it an integer, which keeps the subtraction of large sums below exact.
    doubled_mean = lit(
        [2 * days.start + DAYS_PER_WEEK * (len(days) - 1) for days in days_by_weekday]
    )[weekday]

    doubled_covariance = F.sum(
        col("moment") + col("moment") - col("total") * doubled_mean.cast("decimal(9)")
    )
    models = (
        weekday_sums.filter(lit(last - first + 1 >= MIN_CALENDAR_DAYS))
        .groupBy(key)
        .agg(
            (doubled_covariance.cast("double") / (2 * sum_of_squares)).alias("slope"),
            expr(
                "map_from_entries(collect_list(struct(weekday, CAST(total AS DOUBLE)))) AS totals"
            ),
        )
    )
    future_days = models.selectExpr(
        "*", f"explode(sequence({last + 1}, {last + horizon_days})) AS day"
    )
    level = zeroifnull(col("totals")[weekday]) / day_count
    trend = col("slope") * (col("day") - doubled_mean / 2)
    return future_days.withColumn("weekday", pmod("day", lit(DAYS_PER_WEEK))).select(
        key,
        date_from_unix_date("day").alias("forecast_date"),
        (level + trend).alias("forecast"),
    )

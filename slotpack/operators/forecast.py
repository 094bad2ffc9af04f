"""Forecasting and learned scoring on the expanded daily series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotpack.operators.joins import join_nullsafe
from slotpack.operators.series import iso_weekday
from slotpack.spec import CompactSpec


def same_weekday_accuracy(calendar: DataFrame, spec: CompactSpec, measure: str) -> DataFrame:
    """How far the previous month's weekday means miss each held-out entity-month.

    An entity-month is held out when the month before it is stored too.  Each of its
    days is forecast as the mean of the previous month's days of the same weekday.
    One row per held-out entity-month, with the actual and forecast totals, the mean
    absolute error of a day, and the sum of errors over the actual total.
    """
    keys, value = [*spec.keys, spec.month_col, "weekday"], F.col(measure)
    days = calendar.select(*spec.keys, spec.month_col, value, iso_weekday(spec.date_col).alias("weekday"))
    # Weekdays of an entity-month are few rows, so the forecast is joined to them and not to each day.
    ahead = days.groupBy(*keys).agg(F.avg(value).alias("forecast")).withColumn(
        spec.month_col, F.add_months(spec.month_col, 1))
    miss = F.abs(F.col("forecast") - value)
    return (join_nullsafe(days, ahead, keys).groupBy(*spec.keys, spec.month_col)
            .agg(F.count(F.lit(1)).cast("int").alias("days"), F.sum(value).alias("actual"),
                 F.sum("forecast").alias("forecast"), F.avg(miss).alias("mean_absolute_error"),
                 F.sum(miss).alias("_missed"))
            .withColumn("relative_error", F.try_divide("_missed", "actual")).drop("_missed"))


def backtest(known: DataFrame, spec: CompactSpec, measure: str, windows: tuple[int, ...]) -> dict[int, float]:
    """Summed absolute error of the weekday means over each number of weeks, for all months of the history.

    A month's forecast uses the weeks before its 1st.  Entity-months without a full
    longest window before them are left out, so that all windows face the same days.
    """
    entity = [*spec.keys, "weekday"]
    days = known.withColumn("weekday", iso_weekday(spec.date_col))
    before = Window.partitionBy(*entity).orderBy(spec.date_col)
    month = Window.partitionBy(*entity, F.trunc(spec.date_col, "MM")).orderBy(spec.date_col)
    # Means before each day; a month's first such weekday has the ones that were known when the month began.
    days = days.select(*entity, spec.date_col, measure, F.count(F.lit(1)).over(
        before.rowsBetween(-max(windows), -1)).alias("_weeks"), *[F.avg(F.col(measure).cast("double")).over(
            before.rowsBetween(-w, -1)).alias(f"_mean{w}") for w in windows])
    days = days.select(measure, *[F.first(c).over(month).alias(c) for c in ["_weeks", *[f"_mean{w}" for w in windows]]])
    errors = days.where(F.col("_weeks") == max(windows)).agg(
        *[F.sum(F.abs(F.col(measure) - F.col(f"_mean{w}"))).alias(str(w)) for w in windows]).first()
    return {w: errors[str(w)] for w in windows if errors[str(w)] is not None}


def weekday_forecast(calendar: DataFrame, spec: CompactSpec, measure: str, first_day: str,
                     since: str, windows: tuple[int, ...] = (2, 3, 4, 5, 6, 8, 12)) -> DataFrame:
    """Expected value of ``measure`` on every day of the month that starts on ``first_day``.

    History runs from ``since`` to the day before ``first_day``; days outside come
    from bad clocks and take no part.  A day's forecast is the mean over the
    entity's same weekdays in the last weeks of its own history, idle days counting
    as 0, so an entity that stopped is forecast at its last level.  How many weeks,
    is chosen among ``windows`` by the error over all earlier months; a history too
    short to tell uses the shortest of at least four weeks.
    """
    keys, start = list(spec.keys), F.lit(first_day).cast("date")
    known = calendar.select(*keys, spec.date_col, measure).where(
        (F.col(spec.date_col) >= F.lit(since).cast("date")) & (F.col(spec.date_col) < start))
    errors = backtest(known, spec, measure, windows)
    weeks = min(errors, key=errors.get) if errors else min([w for w in windows if w >= 4], default=windows[-1])
    last = known.groupBy(*keys).agg(F.max(spec.date_col).alias("_last"))
    recent = join_nullsafe(known, last, keys).where(F.col(spec.date_col) > F.date_sub("_last", 7 * weeks))
    profile = recent.groupBy(*keys, iso_weekday(spec.date_col).alias("weekday")).agg(
        F.avg(F.col(measure).cast("double")).alias("_mean"))
    days = last.select(*keys, F.explode(F.sequence(start, F.last_day(start))).alias(spec.date_col))
    days = days.withColumn("weekday", iso_weekday(spec.date_col))
    return join_nullsafe(days, profile, [*keys, "weekday"], "left").select(
        *keys, spec.date_col, F.coalesce("_mean", F.lit(0.0)).alias("forecast"))


def robust_day_scores(calendar: DataFrame, spec: CompactSpec, measure: str,
                      threshold: float = 3.5, accuracy: int = 10_000) -> DataFrame:
    """Score each day against a per-entity, per-weekday robust model.

    Training fits, for every entity and ISO weekday, the median and the
    median absolute deviation (MAD) of ``measure`` over the calendar
    series.  A day's score is |x - median| / (1.4826 * MAD) -- a robust
    z-score -- and it is flagged when the score exceeds ``threshold``.
    Where the MAD is 0 the score is 0 for the median value and +inf
    otherwise.
    """
    keys = [*spec.keys, "weekday"]
    days = calendar.select(*spec.keys, spec.date_col, measure).withColumn(
        "weekday", iso_weekday(spec.date_col))
    med = days.groupBy(*keys).agg(
        F.percentile_approx(F.col(measure).cast("double"), 0.5, accuracy).alias("expected"))
    dev = join_nullsafe(days, med, keys).withColumn(
        "_d", F.abs(F.col(measure) - F.col("expected")))
    mad = dev.groupBy(*keys).agg(F.percentile_approx("_d", 0.5, accuracy).alias("_mad"))
    model = join_nullsafe(med, mad, keys).withColumn("scale", F.lit(1.4826) * F.col("_mad"))
    j = join_nullsafe(days, model.drop("_mad"), keys)
    resid = F.abs(F.col(measure) - F.col("expected"))
    score = (F.when(F.col("scale") > 0, resid / F.col("scale"))
              .when(resid == 0, F.lit(0.0)).otherwise(F.lit(float("inf"))))
    return (j.select(*spec.keys, spec.date_col, measure, "weekday", "expected", "scale",
                     score.alias("score"))
             .withColumn("is_anomaly", F.col("score") > threshold))

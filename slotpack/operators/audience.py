"""Distinct members over rolling spans and weekly cohorts, from the days on which each was active."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def active_days(events: DataFrame, entity: str, member: str, day: Column) -> DataFrame:
    """``(entity, member, days)``: each member's distinct active days in order.

    Repeats within a task are dropped before the shuffle.  Rows without a member are left out.
    """
    return (events.where(F.col(member).isNotNull()).groupBy(entity, member)
            .agg(F.sort_array(F.collect_set(day)).alias("days")))


def rolling_active(days: DataFrame, entity: str, spans: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """``(entity, activity_date, active_<span>d, ...)`` for every date from the entity's first to its last day.

    A member counts once in the ``span`` days that end with the date.  An active
    day opens a member's count and closes it ``span`` days later, or on the
    next active day if that comes first.  So the work grows with the active
    days, whatever the length of the spans, and no list of members is kept.
    """
    names = [f"active_{n}d" for n in spans]

    def change(day: Column, date: Column, amounts: list[int]) -> Column:
        return F.struct(day.alias("day"), date.alias("date"), *[F.lit(a).alias(n) for a, n in zip(amounts, names)])

    def changes(day: Column, place: Column) -> Column:
        following = F.get("days", place + 1)
        return F.array(change(day, day, [1] * len(spans)), *[
            change(day, F.least(F.date_add(day, n), following), [-(k == i) for k in range(len(spans))])
            for i, n in enumerate(spans)])

    sums = (days.select(entity, F.explode(F.flatten(F.transform("days", changes))).alias("x"))
            .groupBy(entity, "x.date").agg(F.max("x.day").alias("day"), *[F.sum(f"x.{n}").alias(n) for n in names]))
    by_date = W.partitionBy(entity).orderBy("date")
    return (sums.select(entity, "date", F.lead("date").over(by_date).alias("until"),
                        F.max("day").over(W.partitionBy(entity)).alias("last"),
                        *[F.sum(n).over(by_date).alias(n) for n in names])
            .where("date <= last")
            .select(entity, F.explode(F.sequence("date", F.least(F.date_sub("until", 1), "last")))
                    .alias("activity_date"), *names))


def weekly_retention(days: DataFrame, entity: str) -> DataFrame:
    """How many members of each weekly cohort are active in each later week, up to the entity's last week.

    A member's cohort is the week (from Monday) of the first active day.  Weeks in
    which none returns have a row with 0.
    """
    week = lambda day: F.trunc(day, "week")
    weeks = days.select(entity, F.array_distinct(F.transform("days", week)).alias("weeks"))
    counts = (weeks.select(entity, F.get("weeks", F.lit(0)).alias("cohort_week"), F.explode("weeks").alias("week"))
              .groupBy(entity, "cohort_week", "week").agg(F.count(F.lit(1)).alias("n")))
    since = F.floor(F.date_diff("week", "cohort_week") / 7).cast("int")
    cohorts = (counts.groupBy(entity, "cohort_week").agg(
        F.map_from_entries(F.collect_list(F.struct(since, "n"))).alias("active"), F.max("week").alias("latest"))
        .withColumn("latest", F.max("latest").over(W.partitionBy(entity))))
    return (cohorts.select(entity, "cohort_week", "active", F.explode(F.sequence(F.lit(0), F.floor(
        F.date_diff("latest", "cohort_week") / 7).cast("int"))).alias("weeks_since"))
        .select(entity, "cohort_week", "weeks_since", F.try_element_at("active", F.lit(0)).alias("cohort_size"),
                F.coalesce(F.try_element_at("active", F.col("weeks_since")), F.lit(0)).alias("active_visitors"))
        .withColumn("retention", F.col("active_visitors") / F.col("cohort_size")))

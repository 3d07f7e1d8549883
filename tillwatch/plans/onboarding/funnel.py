"""Onboarding funnel and backlog metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.dates import explode_date_range, parse_day_first
from tillwatch.functions.labels import first_match, is_stocked
from tillwatch.functions.numbers import sum_where
from tillwatch.functions.text import normalize_channel
from tillwatch.operators.timelines import date_spine
from tillwatch.plans.core.payments import get_store_starts
from tillwatch.plans.core.roster import get_onboarding_dates
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources.tables import Tables

LONG_WAIT_DAYS = 30


def funnel_by_channel(roster: DataFrame, settings: Settings) -> DataFrame:
    """Count merchants per funnel stage by cohort and channel, with subtotals and a grand total.

    A merchant listed in several groups is counted once per subtotal or total.
    """
    stocked = is_stocked(F.col("product_count"), settings)
    by_support = parse_day_first(F.col("onboard_date")).isNotNull()
    stages = {
        "with_store": F.col("store_id").isNotNull(),
        "stocked": stocked,
        "by_support": by_support,
        "onboarded": stocked | by_support,
    }
    stage_flags = roster.na.drop(subset=["url_id", "payment_date"]).select(
        "url_id",
        F.col("payment_date").alias("acc_date"),
        normalize_channel("data_channel").alias("channel"),
        *(condition.alias(name) for name, condition in stages.items()),
    )
    grouping_levels = [["acc_date", "channel"], ["acc_date"], ["channel"], []]
    per_merchant = stage_flags.groupingSets(
        [[*level, "url_id"] for level in grouping_levels],
        "acc_date",
        "channel",
        "url_id",
    ).agg(*(F.bool_or(name).alias(name) for name in stages))

    # Both dimensions are non-null in stage_flags, so a null means the grouping set omits it.
    has_cohort = F.col("acc_date").isNotNull()
    has_channel = F.col("channel").isNotNull()
    group_level = first_match(
        {
            "cohort_channel": has_cohort & has_channel,
            "cohort": has_cohort,
            "channel": has_channel,
        },
        otherwise="all",
    )
    return (
        per_merchant.groupBy(group_level.alias("group_level"), "acc_date", "channel")
        .agg(
            F.count("*").alias("merchants"),
            *(F.count_if(name).alias(name) for name in stages),
        )
        .withColumn("onboarded_share", F.col("onboarded") / F.col("merchants"))
    )


def compute_onboarding_backlog(
    roster: DataFrame, payments: DataFrame, settings: Settings
) -> DataFrame:
    """Count the roster stores entering, leaving and waiting in the onboarding queue each day.

    A store enters on its first payment date and leaves when onboarded, but never before it enters.
    """
    days = settings.history
    completed_on = F.when(
        F.col("onboarded_on").isNotNull(), F.greatest("onboarded_on", "start")
    )
    # Pre-aggregate by start and completion date so the date range bounds the exploded row count.
    queue_intervals = (
        get_onboarding_dates(roster)
        .join(get_store_starts(payments), "store_id")
        .groupBy("start", completed_on.alias("done"))
        .agg(F.count("*").alias("stores"))
        .withColumns(
            {
                "first_day": F.greatest("start", F.lit(days.first)),
                "last_day": F.least("done", F.lit(days.last)),
            }
        )
        .filter(F.col("first_day") <= F.col("last_day"))
    )
    queue_date = F.col("queue_date")
    is_waiting = ~queue_date.eqNullSafe(F.col("done"))
    wait_days = F.datediff(queue_date, "start")
    counts = {
        "arrived": sum_where(wait_days == 0, "stores"),
        "completed": sum_where(~is_waiting, "stores"),
        "waiting": sum_where(is_waiting, "stores"),
        "waiting_over_30": sum_where(
            is_waiting & (wait_days > LONG_WAIT_DAYS), "stores"
        ),
    }
    mean_wait = F.try_divide(
        sum_where(is_waiting, wait_days * F.col("stores")), counts["waiting"]
    )
    daily_backlog = (
        queue_intervals.withColumn(
            "queue_date", explode_date_range("first_day", "last_day")
        )
        .groupBy(queue_date)
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            mean_wait.alias("mean_wait_days"),
        )
    )
    calendar = date_spine(roster.sparkSession, days, "queue_date")
    return calendar.join(daily_backlog, "queue_date", "left").na.fill(0, list(counts))


def onboarding_funnel_by_channel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the onboarding funnel by cohort and sales channel, with subtotals."""
    return funnel_by_channel(Tables(spark, data_dir).roster, settings)


def onboarding_backlog(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the daily backlog of stores that have paid but are not onboarded, with wait times."""
    tables = Tables(spark, data_dir)
    return compute_onboarding_backlog(tables.roster, tables.payments, settings)

"""Project the number of active, low and silent stores with a Markov chain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.functions.arrays import explode_range
from tillwatch.functions.dates import week_end_date
from tillwatch.functions.labels import first_match, is_good_day
from tillwatch.functions.numbers import sum_columns, truncating_div, sum_where
from tillwatch.operators.timelines import build_state_intervals
from tillwatch.plans.core.sales import selling_days
from tillwatch.plans.core.status import has_enough_good_days, build_window_deltas
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources.tables import Tables

STATES = ["active", "low", "silent"]


def build_weekly_state_runs(sales: DataFrame, settings: Settings) -> DataFrame:
    """Return runs of consecutive weeks in one ``state``, from each store's first non-silent week.

    ``stays`` counts the self-transitions within a run. ``next_state`` is null for the current run.
    """
    weeks = settings.weekly_run_dates
    daily_flags = selling_days(
        sales, weeks.with_lead_in(settings.lookback_days)
    ).select(
        "store_id",
        "trx_date",
        is_good_day(F.col("trx"), settings).cast("int").alias("good_days"),
        F.lit(1).alias("selling_days"),
    )
    deltas = build_window_deltas(daily_flags, "store_id", settings)
    state = first_match(
        {
            "active": has_enough_good_days("good_days", settings),
            "low": F.col("selling_days") > 0,
        },
        otherwise="silent",
    )
    store_window = Window.partitionBy("store_id").orderBy("first_day")
    return (
        build_state_intervals(
            deltas.withColumn("day", week_end_date("day", weeks.last)),
            ["store_id"],
            weeks,
            state,
        )
        .select(
            "state",
            truncating_div(F.datediff("last_day", "first_day"), 7).alias("stays"),
            F.lead("state").over(store_window).alias("next_state"),
            F.row_number().over(store_window).alias("run_no"),
        )
        .filter((F.col("run_no") > 1) | (F.col("state") != "silent"))
        .drop("run_no")
    )


def _transition_probability(source: str, target: str) -> Column:
    """Return an aggregate expression for the ``source`` to ``target`` transition probability."""
    is_source = F.col("state") == source
    self_transitions = sum_where(is_source, "stays")
    transitions = (
        self_transitions
        if source == target
        else F.count_if(is_source & (F.col("next_state") == target))
    )
    total_transitions = self_transitions + F.count_if(
        is_source & F.col("next_state").isNotNull()
    )
    return F.coalesce(
        F.try_divide(transitions, total_transitions), F.lit(float(source == target))
    )


def project_states(
    sales: DataFrame, settings: Settings, horizon_weeks: int = 26
) -> DataFrame:
    """Project current store counts by state using the observed weekly transition probabilities.

    A state with no observed transitions, not even to itself, is treated as absorbing.
    """
    markov_chain = build_weekly_state_runs(sales, settings).agg(
        F.array(
            *(
                F.count_if((F.col("state") == state) & F.col("next_state").isNull())
                for state in STATES
            )
        )
        .cast("array<double>")
        .alias("today"),
        *(
            _transition_probability(a, b).alias(f"{a}_to_{b}")
            for a in STATES
            for b in STATES
        ),
    )

    def apply_transitions(counts: Column, _: Column) -> Column:
        return F.array(
            *(
                sum_columns(
                    counts[i] * F.col(f"{a}_to_{b}") for i, a in enumerate(STATES)
                )
                for b in STATES
            )
        )

    counts = F.aggregate(
        F.array_repeat(F.lit(1), "weeks_ahead"), "today", apply_transitions
    )
    by_state = F.explode(F.map_from_arrays(F.lit(STATES), counts))
    weeks_ahead = explode_range(0, horizon_weeks)
    return markov_chain.withColumn("weeks_ahead", weeks_ahead).select(
        "weeks_ahead", by_state.alias("state", "expected_stores")
    )


def activity_mix_projection(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Project how many current stores will be active, low or silent over the next 26 weeks."""
    return project_states(Tables(spark, data_dir).sales, settings)

"""Cohort report (third published table): onboarding funnel and activity by acquisition month.

The *classic* rules are the default because the report history was built with them. They have four
known issues, which the *corrected* rules fix:

1. Multiple sales rows for the same merchant and day are flagged separately. Fix: sum them first.
2. Four metrics count store ids, so merchants without one are excluded and ``merchant_not_found``
   never exceeds 0. Fix: count merchants in every metric.
3. A count with no matching entries is null, which propagates to derived metrics. Fix: use 0.
4. ``total_onboard`` adds two counts that can overlap. Fix: count each merchant once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.labels import ACTIVE, onboard_timing
from tillwatch.functions.numbers import percent
from tillwatch.operators.distinct import DistinctCount, count_distinct_where
from tillwatch.operators.sizing import materialize_if_needed
from tillwatch.plans.core.window import merchant_windows
from tillwatch.plans.reports.summary import build_merchant_summary, score_entries
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources.schemas import REPORT_COLUMNS
from tillwatch.sources.tables import Tables

RUN_DATE = "data_collection_date"
COUNTS = [
    "store_acq",
    "total_onboard",
    "total_onboard_by_support",
    "regular_onboard",
    "late_onboard",
    "self_onboard",
    "no_onboard_req",
    "active_merchant",
    "non_active_merchant",
    "active_by_product",
    "non_active_by_product",
    "merchant_not_found",
]
PERCENTAGES = ["pct_onboard_acq", "pct_cohort_merchant"]
REPORT_SCHEMA = ", ".join(
    [f"{RUN_DATE} date", "acc_date string"]
    + [f"{name} bigint" for name in COUNTS]
    + [f"{name} double" for name in PERCENTAGES]
)
_COUNTED_COLUMNS = REPORT_COLUMNS["roster"]


def store_key(settings: Settings) -> str:
    """Return the key column for the four metrics that count store ids under the classic rules."""
    return "url_id" if settings.corrected else "store_id"


def onboarding_counts(settings: Settings) -> dict[str, DistinctCount]:
    """Return the count definitions that depend only on the roster."""
    onboarded_by_support = F.col("onboard_month").isNotNull()
    timing = onboard_timing(F.col("onboard_month"), F.col("acc_date"))
    active_by_product = F.col("status_product") == ACTIVE
    counts = {
        "store_acq": DistinctCount("url_id", F.lit(True)),
        "total_onboard_by_support": DistinctCount("url_id", onboarded_by_support),
        "regular_onboard": DistinctCount("url_id", timing == "regular"),
        "late_onboard": DistinctCount(store_key(settings), timing == "late"),
        "self_onboard": DistinctCount(
            "url_id", active_by_product & ~onboarded_by_support
        ),
        "active_by_product": DistinctCount("url_id", active_by_product),
        "non_active_by_product": DistinctCount("url_id", ~active_by_product),
        "merchant_not_found": DistinctCount(
            store_key(settings), F.col("store_id").isNull()
        ),
    }
    if settings.corrected:
        counts["total_onboard"] = DistinctCount(
            "url_id", onboarded_by_support | active_by_product
        )
    return counts


def activity_counts(settings: Settings) -> dict[str, DistinctCount]:
    """Return the count definitions that depend on sales, and therefore on the run date."""
    is_active = F.col("status") == ACTIVE
    return {
        "active_merchant": DistinctCount(store_key(settings), is_active),
        "non_active_merchant": DistinctCount(store_key(settings), ~is_active),
    }


def finalize_report(
    counts: DataFrame, settings: Settings, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the totals and percentages to dated cohort counts, in the published column order."""
    if settings.corrected:
        counts = counts.na.fill(0, [name for name in COUNTS if name in counts.columns])
    else:
        total_onboard = F.col("total_onboard_by_support") + F.col("self_onboard")
        counts = counts.withColumn("total_onboard", total_onboard)
    derived_cols = {
        "no_onboard_req": F.col("store_acq") - F.col("total_onboard"),
        "pct_onboard_acq": percent("total_onboard_by_support", "store_acq"),
        "pct_cohort_merchant": percent("active_merchant", "store_acq"),
    }
    return counts.withColumns(derived_cols).select(
        *group_cols, RUN_DATE, "acc_date", *COUNTS, *PERCENTAGES
    )


def summarize_cohorts(
    summary: DataFrame, settings: Settings, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate a merchant summary into the cohort report, excluding null cohort keys."""
    counts = count_distinct_where(
        summary.filter(F.col("acc_date").isNotNull()),
        [*group_cols, "acc_date"],
        {**onboarding_counts(settings), **activity_counts(settings)},
    )
    return finalize_report(
        counts.withColumn(RUN_DATE, F.lit(settings.run_date)), settings, group_cols
    )


def build_cohort_report(
    roster: DataFrame,
    sales: DataFrame,
    stores: DataFrame,
    settings: Settings,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Build the cohort report separately for each non-null combination of ``group_cols``."""
    entries = roster.select(*dict.fromkeys([*group_cols, *_COUNTED_COLUMNS]))
    entries = entries.na.drop(subset=list(group_cols)) if group_cols else entries
    summary = build_merchant_summary(entries, sales, stores, settings, group_cols)
    return summarize_cohorts(summary, settings, group_cols)


def compare_report_modes(
    roster: DataFrame, sales: DataFrame, stores: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per cohort and count that differs between the classic and corrected reports."""
    entries = roster.select(_COUNTED_COLUMNS)
    windows = materialize_if_needed(
        merchant_windows(roster, sales, stores, settings), "merchant-windows"
    )

    def build_unpivoted_report(corrected: bool, value_col: str) -> DataFrame:
        mode_settings = settings.with_corrections(corrected)
        report = summarize_cohorts(
            score_entries(entries, windows, mode_settings), mode_settings
        )
        return report.unpivot("acc_date", COUNTS, "metric", value_col)

    original_value = F.col("original_value")
    corrected_value = F.col("corrected_value")
    return (
        build_unpivoted_report(False, "original_value")
        .join(build_unpivoted_report(True, "corrected_value"), ["acc_date", "metric"])
        .filter(~original_value.eqNullSafe(corrected_value))
        .withColumn("difference", corrected_value - original_value)
    )


def cohort_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the merchants in each monthly cohort that are onboarded, have products or are active."""
    tables = Tables(spark, data_dir).for_reports
    return build_cohort_report(tables.roster, tables.sales, tables.stores, settings)


def cohort_report_corrected(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the cohort report under the corrected rules, so that its totals reconcile."""
    return cohort_report(spark, data_dir, settings.with_corrections())


def cohort_report_by_period(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the cohort report per roster period, using only that period's entries and stores."""
    tables = Tables(spark, data_dir)
    return build_cohort_report(
        tables.roster, tables.sales, tables.stores, settings, ["period"]
    )


def report_mode_differences(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the published metrics that would change under the corrected rules."""
    tables = Tables(spark, data_dir)
    return compare_report_modes(tables.roster, tables.sales, tables.stores, settings)

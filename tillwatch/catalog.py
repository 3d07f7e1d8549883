"""Registry of named queries. Each takes a session and an input directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans.activity.ranking import (
    merchant_audit_sample,
    merchant_cohort_ranking,
    support_call_list,
)
from tillwatch.plans.activity.rolling import rolling_activity_status
from tillwatch.plans.activity.thresholds import threshold_sensitivity
from tillwatch.plans.billing.coverage import (
    sales_by_subscription_state,
    subscription_periods,
)
from tillwatch.plans.billing.payment_history import new_and_renewal_payments
from tillwatch.plans.billing.renewals import renewal_rate_by_activity
from tillwatch.plans.cohorts.lifecycle import (
    cohort_ramp_curve,
    cohort_survival,
    time_to_first_sale,
)
from tillwatch.plans.cohorts.retention import (
    cohort_retention_matrix,
    monthly_growth_accounting,
)
from tillwatch.plans.cohorts.weekly import cohort_weekly_trend
from tillwatch.plans.core.roster import latest_period_roster, prepared_roster
from tillwatch.plans.core.sales import roster_paid_sales
from tillwatch.plans.core.window import merchant_activity_matrix
from tillwatch.plans.estimates.distinct_stores import (
    approx_cohort_reach,
    approx_rolling_selling_stores,
)
from tillwatch.plans.estimates.distribution import (
    approx_daily_sales_quantiles,
    approx_dominant_stores,
)
from tillwatch.plans.estimates.similar_starts import approx_similar_starts
from tillwatch.plans.models.activation import early_activation_score
from tillwatch.plans.models.forecast import store_sales_forecast
from tillwatch.plans.models.inactivity import inactivity_risk
from tillwatch.plans.models.renewal import renewal_propensity
from tillwatch.plans.models.segments import weekday_segments
from tillwatch.plans.models.uplift import onboarding_uplift
from tillwatch.plans.network.chains import chain_rollup
from tillwatch.plans.network.identity import merchant_identity_groups
from tillwatch.plans.onboarding.funnel import (
    onboarding_backlog,
    onboarding_funnel_by_channel,
)
from tillwatch.plans.onboarding.outcomes import (
    activity_by_onboarding_path,
    onboarding_before_after,
)
from tillwatch.plans.onboarding.trial import onboarding_trial_effect
from tillwatch.plans.quality.lateness import late_sales_restatement, sales_arrival_lag
from tillwatch.plans.quality.reconciliation import (
    missing_store_match,
    roster_payment_reconciliation,
    roster_store_reconciliation,
)
from tillwatch.plans.quality.roster_checks import roster_deduplicate, roster_validation
from tillwatch.plans.quality.sales_checks import (
    repeated_sales_impact,
    sales_validation,
    unreported_sales_audit,
)
from tillwatch.plans.reports.acquisition import (
    acquisition_extract,
    acquisition_to_cohort_report,
)
from tillwatch.plans.reports.backfill import report_history_backfill
from tillwatch.plans.reports.cohorts import (
    cohort_report,
    cohort_report_by_period,
    cohort_report_corrected,
    report_mode_differences,
)
from tillwatch.plans.reports.daily import daily_activity, daily_activity_corrected
from tillwatch.plans.reports.export import report_sheet_export, snapshot_sheet_export
from tillwatch.plans.reports.publish import (
    publish_cohort_reports,
    publish_latest_period_reports,
)
from tillwatch.plans.reports.repaired import cohort_report_repaired_roster
from tillwatch.plans.reports.reruns import (
    publish_restart_after_stop,
    report_history_append,
)
from tillwatch.plans.reports.summary import merchant_summary, merchant_summary_corrected
from tillwatch.plans.trends.anomalies import sales_anomalies
from tillwatch.plans.trends.concentration import sales_concentration
from tillwatch.plans.trends.day_effects import calendar_day_effects
from tillwatch.plans.trends.projection import activity_mix_projection
from tillwatch.plans.trends.store_series import low_sales_streaks, store_sales_trend
from tillwatch.plans.upkeep.merchant_days import daily_activity_refresh
from tillwatch.plans.upkeep.nightly import nightly_update_and_publish
from tillwatch.plans.upkeep.roster_merge import (
    roster_acquisition_merge,
    roster_edits_upsert,
)
from tillwatch.plans.upkeep.sales_load import sales_incremental_load
from tillwatch.plans.upkeep.sales_merge import sales_changes_merge
from tillwatch.plans.upkeep.sheets import publish_from_worksheets, roster_sheet_ingest
from tillwatch.plans.upkeep.status_history import merchant_status_history
from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.streaming.cohorts import (
    stream_cohort_activity,
    stream_onboarding_funnel,
    stream_report_history,
)
from tillwatch.streaming.feed_health import (
    stream_arrival_monitor,
    stream_sales_corrections,
)
from tillwatch.streaming.payments import (
    stream_new_merchants,
    stream_sales_after_payment,
)
from tillwatch.streaming.store_days import (
    stream_activation_dates,
    stream_daily_totals,
    stream_selling_spells,
)

_QUERY_FUNCTIONS = (
    acquisition_extract,
    acquisition_to_cohort_report,
    report_history_backfill,
    cohort_report,
    cohort_report_corrected,
    cohort_report_by_period,
    report_mode_differences,
    daily_activity,
    daily_activity_corrected,
    report_sheet_export,
    snapshot_sheet_export,
    publish_cohort_reports,
    publish_latest_period_reports,
    cohort_report_repaired_roster,
    report_history_append,
    publish_restart_after_stop,
    merchant_summary,
    merchant_summary_corrected,
    prepared_roster,
    latest_period_roster,
    roster_paid_sales,
    merchant_activity_matrix,
    daily_activity_refresh,
    roster_edits_upsert,
    roster_acquisition_merge,
    sales_incremental_load,
    sales_changes_merge,
    nightly_update_and_publish,
    roster_sheet_ingest,
    publish_from_worksheets,
    merchant_status_history,
    subscription_periods,
    sales_by_subscription_state,
    new_and_renewal_payments,
    renewal_rate_by_activity,
    sales_arrival_lag,
    late_sales_restatement,
    roster_store_reconciliation,
    roster_payment_reconciliation,
    missing_store_match,
    roster_validation,
    roster_deduplicate,
    sales_validation,
    unreported_sales_audit,
    repeated_sales_impact,
    time_to_first_sale,
    cohort_ramp_curve,
    cohort_survival,
    cohort_retention_matrix,
    monthly_growth_accounting,
    cohort_weekly_trend,
    onboarding_funnel_by_channel,
    onboarding_backlog,
    activity_by_onboarding_path,
    onboarding_before_after,
    onboarding_trial_effect,
    merchant_cohort_ranking,
    support_call_list,
    merchant_audit_sample,
    rolling_activity_status,
    threshold_sensitivity,
    sales_anomalies,
    sales_concentration,
    calendar_day_effects,
    activity_mix_projection,
    low_sales_streaks,
    store_sales_trend,
    chain_rollup,
    merchant_identity_groups,
    approx_cohort_reach,
    approx_rolling_selling_stores,
    approx_daily_sales_quantiles,
    approx_dominant_stores,
    approx_similar_starts,
    early_activation_score,
    store_sales_forecast,
    inactivity_risk,
    renewal_propensity,
    weekday_segments,
    onboarding_uplift,
    stream_cohort_activity,
    stream_report_history,
    stream_onboarding_funnel,
    stream_arrival_monitor,
    stream_sales_corrections,
    stream_new_merchants,
    stream_sales_after_payment,
    stream_daily_totals,
    stream_activation_dates,
    stream_selling_spells,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    query.__name__: query for query in _QUERY_FUNCTIONS
}


def describe_query(name: str) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(QUERIES[name]).splitlines()[0]


def run_query(
    name: str, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run a query by name. Queries that use no dates or thresholds are not passed ``settings``."""
    query = QUERIES[name]
    if "settings" in inspect.signature(query).parameters:
        return query(spark, data_dir, settings)
    return query(spark, data_dir)

"""Onboarding, activity and cohort analytics for a point-of-sale service, built on PySpark."""

from tillwatch.settings import DEFAULT_SETTINGS, Settings
from tillwatch.sources.tables import Tables

__all__ = ["DEFAULT_SETTINGS", "Settings", "Tables"]

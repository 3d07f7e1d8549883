"""Shared transformations for merchants, cohorts, daily totals, activity and first payments."""

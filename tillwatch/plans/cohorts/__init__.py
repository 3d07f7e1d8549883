"""Cohort analyses over time: retention, ramp-up, survival and weekly activity."""

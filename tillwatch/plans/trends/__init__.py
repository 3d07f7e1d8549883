"""Patterns in daily sales: streaks, trends, anomalies, concentration and day effects."""

"""Approximate dashboard metrics that trade a small, documented error for lower compute cost."""

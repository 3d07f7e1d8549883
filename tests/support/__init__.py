"""Test helpers for building synthetic tables and comparing results."""

"""Merchant activity analyses beyond the nightly report: trends, threshold sensitivity, call lists."""

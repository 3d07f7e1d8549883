"""Subscription analyses: new payments, renewals, coverage periods and their relation to sales."""

"""Support onboarding analyses: funnel, backlog and merchant outcomes."""

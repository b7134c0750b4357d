"""Gym chain analytics: member profiles, churn analysis and churn prediction."""

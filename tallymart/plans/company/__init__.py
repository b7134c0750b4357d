"""Warehouse, reports and dashboard for a company that sells subscriptions and goods."""

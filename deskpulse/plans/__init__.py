"""Whole jobs: views, KPI tables, cleaning, reports and models."""

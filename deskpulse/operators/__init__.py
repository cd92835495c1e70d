"""Relational building blocks over the ticket tables (DataFrame in, DataFrame out)."""

"""Analytical queries on capacity and turnover."""

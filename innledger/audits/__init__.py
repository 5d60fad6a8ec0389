"""Data quality audits for each layer. Violations are returned as results and never raised as exceptions."""

"""Domain-agnostic, skew-tolerant DataFrame operators.

Column names must be plain SQL identifiers.
"""

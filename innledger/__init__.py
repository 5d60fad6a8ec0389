"""A Spark data warehouse that combines an accommodation register with company tax data."""

__version__ = "0.1.0"

"""A Spark data mart that builds a star schema, reports and forecasts from monthly taxi trip files."""

__version__ = "0.1.0"

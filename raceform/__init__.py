"""Race results, driver form and race forecasts on Spark."""

__version__ = "0.1.0"

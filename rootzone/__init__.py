"""Turn orchard sensor, weather and irrigation records into model-ready time series on Spark."""

__version__ = "0.1.0"

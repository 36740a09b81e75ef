"""Feature engineering and star-rating prediction for review sites, on Apache Spark."""

__version__ = "0.1.0"

"""Motor-racing analytics and finishing-position models on Apache Spark."""

__version__ = "0.1.0"

"""Load, validate, publish and analyse payment transactions with Spark."""

__version__ = "0.1.0"

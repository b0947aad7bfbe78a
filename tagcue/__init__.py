"""tagcue: recommend hashtags for short messages from cross-occurrence indicators, on Spark."""

__version__ = "0.1.0"

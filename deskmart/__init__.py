"""A support-intelligence warehouse for an investment platform, built on PySpark."""

__version__ = "0.1.0"

"""Clean, link and analyse a pipe-segment registry and well casing failures on Spark."""

__version__ = "0.1.0"

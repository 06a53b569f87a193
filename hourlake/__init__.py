"""Land, load, check and analyse hourly archives of code-hosting activity with PySpark."""

__version__ = "0.1.0"

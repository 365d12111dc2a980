"""Customer analytics for online marketplaces on PySpark: from raw order files to segments and reports."""

__version__ = "0.1.0"

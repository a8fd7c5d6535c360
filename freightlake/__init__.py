"""Spark-native analytics for a logistics operator's orders, shipping, billing and stock.

The package mirrors the operational tables into a Parquet lake, audits and cleans them
with rules that report every change, builds a star schema of dimensions and facts,
validates each layer and answers the business questions (on-time delivery, freight
revenue, contribution margin, stock volume) as composable DataFrame functions.
"""

from freightlake.settings import Settings

__all__ = ["Settings"]

"""Indicator mart on Spark.

Turns wide monthly indicator workbooks into long observations, loads them into
a star-schema mart with stable surrogate keys and integrity checks, and reports
how each company group's month-over-month change compares with the change in
the overall average. Every step is a DataFrame operator, so the same code runs
on a laptop and on a cluster.
"""

__version__ = "0.1.0"

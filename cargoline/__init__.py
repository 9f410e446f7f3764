"""Order-line analytics on Spark.

The package turns a raw order-line export into clean typed lines, a star schema
(five dimensions and one fact table) and a set of profiling, validation and
business reports. Every operator is a function from DataFrames to a DataFrame
built from Spark's own expressions, so Catalyst plans, prunes and distributes
the work; jobs in :mod:`cargoline.plans` chain the operators and write their
outputs, and :mod:`cargoline.streaming` does the same for files and messages
that arrive over time.
"""

__version__ = "0.1.0"

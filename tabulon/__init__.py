"""tabulon: business reports for a multi-site restaurant and retail business, built on Spark.

Each report is a function from DataFrames to a DataFrame, written with Spark's own joins,
aggregates, windows and recursive queries so that Catalyst plans and distributes the work.
The ``jobs`` package wraps reports into runnable entry points that read a folder of Parquet
tables; ``streaming`` keeps running totals current as rows arrive.
"""

__version__ = "0.1.0"

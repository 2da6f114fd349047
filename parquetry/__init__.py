"""parquetry: Spark jobs that turn trees or archives of JSON documents into clean
Parquet datasets, and audit and profile the datasets that result.

Every operator is a function from DataFrame(s) to DataFrame, built from Spark SQL
expressions so that Catalyst plans the whole job; the few per-row helpers that
Python must do (reading tar archives) run inside Arrow-batched tasks.
"""

__version__ = "0.1.0"

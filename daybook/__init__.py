"""daybook: Spark jobs for dated operational records.

Delivered CSV lines (incidents, transport delays, sales) are cleaned, reported
on, loaded into keyed Parquet tables without duplicates and queried; small
feed-forward networks are trained and scored over feature tables with
full-batch gradient descent. Every operator is a function from DataFrames to
DataFrames, so Catalyst plans the whole job.
"""

__version__ = "0.1.0"

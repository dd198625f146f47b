"""commerce_lake: a Spark batch and streaming lake for marketplace order data.

Raw files land in a landing zone; the library converts them to Parquet, cleans
and deduplicates every dataset, joins them into one wide order-item table,
derives delivery, seller, buyer, review and payment reports, and publishes the
results as catalogued tables that analysts query with Spark SQL.

Every transformation takes and returns DataFrames and triggers no action, so
Catalyst sees one plan per report. Only the stage functions that publish data
write files.
"""

__version__ = "0.1.0"

"""propertylake: property-sale analytics on Spark.

Ingest sale records from CSV files and JSON message streams, clean them into
a typed table, report prices and volumes by year, category and county, fit
and score MLlib price and flight-delay models, and export search documents,
all as DataFrame, Structured Streaming and MLlib operations.
"""

__version__ = "0.1.0"

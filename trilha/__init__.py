"""trilha: schema-checked ingest and conformance of travel-spending deliveries on Spark.

Zipped, delimited deliveries become raw text tables, then typed Silver tables whose
relational rules (required values, ranges, lengths, unique and foreign keys) are checked
as ordinary DataFrame operations, then reports over the accepted rows.
"""

__version__ = "0.1.0"

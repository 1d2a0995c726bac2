"""Spark-native lakehouse jobs for ERP accounting data.

Change events from the ledger database and file feeds land as raw records
(bronze), are decoded, validated and deduplicated into current tables with
soft deletes (silver) while rejected rows go to quarantine, and reporting
marts (gold) are recomputed from silver.  Every job is a DataFrame function,
so the same code runs as a batch job or inside a Structured Streaming
micro-batch.
"""

__version__ = "0.1.0"

"""ledgerlens: bank-statement analytics on Spark.

Rebuilds transactions from the positioned words and ruled-table cells of
statement pages, cleans and categorises them, and builds two outputs from
the same rows: per-statement reports (cash flow, categories, merchants,
unusual debits) and a warehouse star schema with an incremental fact table,
merchant category history and data-quality checks.

Every operator is a DataFrame-to-DataFrame function; nothing collects data
to the driver except fixed-size configuration (keyword rules, layouts).
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "jobs"]

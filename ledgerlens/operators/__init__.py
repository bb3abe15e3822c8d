"""DataFrame-to-DataFrame operators: layout reconstruction, extraction,
report summaries, warehouse staging and marts, incremental tables and
data-quality checks."""

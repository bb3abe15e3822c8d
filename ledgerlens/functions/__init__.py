"""Column expressions: date and amount parsing, merchant names, keys and
rule categorisation."""

"""Generic DataFrame operators: filters, joins, aggregates, rankings, merges and checks."""

"""Table-level operators: filters, joins, aggregates, runs, ordering, quality checks."""

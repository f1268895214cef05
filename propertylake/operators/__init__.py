"""DataFrame-to-DataFrame operators: cleaning, reports, quality checks, joins, splits."""

"""DataFrame -> DataFrame operators: cleaning, joins, aggregates, windows, reshaping."""

"""DataFrame -> DataFrame operators: cleaning, joins, silver, gold, reports, merges."""

"""DataFrame building blocks shared by the jobs: filters, aggregates, joins, ranking, windows."""

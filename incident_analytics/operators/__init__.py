"""DataFrame-to-DataFrame building blocks: schema checks, reconciliation, measures, header checks, joins."""

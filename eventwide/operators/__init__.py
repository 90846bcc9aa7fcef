"""DataFrame-to-DataFrame steps: column manifest, flattening, fill, aggregation, joins, audits."""

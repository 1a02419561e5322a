"""DataFrame-to-DataFrame transformations: validation, summaries, reports and audits."""

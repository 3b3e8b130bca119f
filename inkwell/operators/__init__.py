"""DataFrame -> DataFrame operators: cleaning, enrichment, analytics, measures, reports."""

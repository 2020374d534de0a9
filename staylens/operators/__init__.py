"""DataFrame operators: reports, classification, valuation, cohorts, ingest."""

"""DataFrame operators: lookups, telehealth flags, priority scoring,
histograms, staging, graph links and sampling."""

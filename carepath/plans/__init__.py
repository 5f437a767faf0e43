"""Pipelines: the two extracts and the reports and audits built on them."""

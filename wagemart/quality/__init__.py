"""Data-quality checks and audits for the sources (pre-load) and the warehouse (post-load)."""

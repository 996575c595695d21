"""Composite jobs: the four feeds, the unified load, dashboard tables and data-quality audits."""

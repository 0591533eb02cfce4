"""End-to-end jobs: ingest, mart build, analyses and reports."""

"""Multi-step jobs: full builds, incremental loads, customer history and feed ingestion."""

"""DataFrame operators: ingest, rollups, per-machine sequences, scrap, stored-table repairs."""

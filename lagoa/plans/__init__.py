"""Domain jobs: catalog, market, census, store purchases and CSV ingest."""

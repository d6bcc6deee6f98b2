"""DataFrame operators of the ingest flow."""

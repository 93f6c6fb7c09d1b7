"""DataFrame -> DataFrame operators of the ingest, storage, quality and analytics jobs."""

"""End-to-end jobs: ingest into the collection, retrieve contexts, answer questions."""

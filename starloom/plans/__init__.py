"""Star-schema builders, analytics, warehouse writes and the end-to-end jobs."""

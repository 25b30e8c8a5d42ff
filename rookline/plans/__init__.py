"""Jobs: the ten warehouse models, ingest, analytics, audits and the build."""

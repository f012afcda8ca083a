"""DataFrame-to-DataFrame operators: ingest, linking, store updates, reports, rankings and boards."""

"""Sources and sinks: CSV ingest, load-order numbering, staging and table writes."""

"""Input tables: declared schemas, checked readers and the catalog ingestion job."""

"""Schema definitions, readers, table storage and the shared scratch directory."""

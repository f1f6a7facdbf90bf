"""Table loaders, raw ingestion and the cleaned views every job starts from."""

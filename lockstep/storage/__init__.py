"""Job output storage: write-once Parquet folders on a shared file system."""

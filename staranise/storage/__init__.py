"""Table storage: Parquet folders on any Hadoop-compatible file system, registered in the Spark catalog."""

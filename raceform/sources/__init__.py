"""Read and write tables, pages and reports on any Hadoop-compatible file system."""

"""Storage layer: Hadoop file system access, scratch space and published tables."""

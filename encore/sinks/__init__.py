"""Writers: partitioned CSV result folders and versioned serving tables."""

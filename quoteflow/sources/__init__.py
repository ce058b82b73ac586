"""Sources and sinks: quote CSV files, the raw table and versioned model tables."""

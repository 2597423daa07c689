"""Sources and sinks: declared-schema reads, writers, file inventories, synthetic data."""

"""Data sources and sinks: feed schemas, landing zone files and warehouse tables."""

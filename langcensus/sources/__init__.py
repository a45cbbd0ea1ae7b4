"""Data sources and sinks: input tables, file trees, services, the warehouse and databases."""

"""Sources and sinks: table folders, the warehouse, message topics, CSV and databases."""

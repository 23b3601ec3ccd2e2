"""Output sinks: datasets and keyed tables in the lake, databases, and downstream services."""

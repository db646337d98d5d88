"""Sources and sinks: the paginated feed, JSON files, date-partitioned tables and the catalog."""

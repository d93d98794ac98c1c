"""Writers: month-partitioned landing tables, quarantine tables and keyed serving tables."""

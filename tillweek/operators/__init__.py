"""Domain-independent DataFrame operators for joins, rankings, change logs and graphs."""

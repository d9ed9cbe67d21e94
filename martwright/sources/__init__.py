"""Sources and sinks: the landing table, the warehouse store, JDBC stores and CSV export."""

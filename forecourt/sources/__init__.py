"""Data sources and sinks: landed documents, stored tables, exports and scratch space."""

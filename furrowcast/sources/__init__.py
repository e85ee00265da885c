"""I/O for files, tables, stores, HTTP and the raw formats submitted by sites."""

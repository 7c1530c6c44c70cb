"""I/O for source files, warehouse tables, scratch tables and the catalog."""

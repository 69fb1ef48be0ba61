"""I/O for warehouse tables, CSV files, persisted tables and the shared working directory."""

"""Writers: warehouse tables and folders, serving tables, JDBC."""

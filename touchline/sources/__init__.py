"""Input readers and storage for tables, cursors and exports."""

"""Sources: warehouse tables, landing manifests and lines, landing and master CSVs."""

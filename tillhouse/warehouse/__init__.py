"""Star schema table definitions, transformations from source exports, and load jobs."""

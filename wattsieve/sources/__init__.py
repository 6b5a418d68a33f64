"""Read input data and write stage tables, merged tables and reports."""

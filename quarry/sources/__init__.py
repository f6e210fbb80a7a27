"""Reading and writing tables: declared-schema scans and streams, catalog
writes (create, select-into, positional inserts, replace, reset), session
staging tables and uniquely named scratch tables."""

"""DataFrame operators over records, signals, archives and commit logs."""

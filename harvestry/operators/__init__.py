"""DataFrame operators that jobs are built from."""

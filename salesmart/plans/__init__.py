"""Sales warehouse jobs: loading, validation, replication, reporting and data mining."""

"""DataFrame -> DataFrame operators for each domain."""

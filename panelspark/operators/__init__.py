"""DataFrame -> DataFrame operators over the panel and the service logs."""

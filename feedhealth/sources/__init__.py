"""Sources: landed API responses, the monitoring HTTP API, file streams."""

"""Sources: table scans and CSV drops."""

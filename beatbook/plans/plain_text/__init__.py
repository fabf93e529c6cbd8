"""Parse the export as plain text to reproduce and explain stored results computed that way."""

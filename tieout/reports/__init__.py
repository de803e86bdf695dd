"""Reports on the outputs of a close: financial statements, scope changes and difference analysis."""

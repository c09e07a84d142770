"""DataFrame operators: candidate selection, data-quality checks and reports."""

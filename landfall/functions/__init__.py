"""Column expressions for HTML pages, URLs, HTTP responses, delimited text and timestamps."""

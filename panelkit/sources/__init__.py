"""Input schemas, readers, and parsers for uploaded CSV and submitted JSON."""

"""Table readers with declared schemas, and reproducible generated sources."""

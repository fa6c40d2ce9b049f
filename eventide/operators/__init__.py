"""DataFrame -> DataFrame operators: statistics, sessions, watermarks, validation."""

"""Read input tables, flatten raw payloads and maintain the stored tables."""

"""Read input tables and parse raw downloads and stored pages into typed tables."""

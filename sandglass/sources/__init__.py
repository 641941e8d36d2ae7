"""Read input tables and feeds, and publish output tables."""

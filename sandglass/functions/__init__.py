"""Per-deadline business rules as Spark column expressions, shared by batch and streaming jobs."""

"""Models that are trained, stored and applied with Spark."""

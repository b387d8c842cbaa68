"""Read input tables and persist intermediate and final results to shared storage."""

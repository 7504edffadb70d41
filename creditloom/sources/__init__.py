"""Read raw input data and persist tables, fitted state and scores to shared storage."""

"""Credit default models trained with Spark ML, plus related search and screening utilities."""

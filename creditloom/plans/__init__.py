"""Batch jobs for a consumer lender, from raw data ingestion to published scores."""

"""Credit-risk feature books, scorecards and scoring on Apache Spark."""

__version__ = "0.1.0"

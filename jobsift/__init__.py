"""jobsift: turn job-bulletin texts and JSON job records into typed posting tables with Spark.

Every extractor is a native Spark expression (no Python on executors), so the same
operators serve batch tables and Structured Streaming queries.
"""

__version__ = "0.1.0"

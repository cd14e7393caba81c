"""Daily fixed-income pipelines on Spark that ingest vendor files and produce validated deliveries."""

__version__ = "0.1.0"

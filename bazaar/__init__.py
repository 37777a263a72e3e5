"""Marketplace analytics on Apache Spark: silver typing, a data-quality log, a star schema,
dashboard measures, streaming feeds, sketches and models, all as Spark DataFrame jobs."""

__version__ = "0.1.0"

"""Film catalog analytics on Spark: from a knowledge-graph dump to rating reports and models."""

__version__ = "0.1.0"

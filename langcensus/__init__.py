"""Spark jobs that build, check and analyse a census of the world's languages."""

__version__ = "0.1.0"

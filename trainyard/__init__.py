"""Spark jobs for preparing large file datasets and training and evaluating classifiers on them."""

__version__ = "0.1.0"

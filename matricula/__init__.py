"""Build model-ready training tables from student records with PySpark."""

__version__ = "0.1.0"

"""Bronze, silver and gold data jobs for an online-course business, on PySpark."""

__version__ = "0.1.0"

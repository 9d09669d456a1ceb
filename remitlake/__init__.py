"""A PySpark medallion data lake (Bronze, Silver, Gold) for instant payments, with fraud screening."""

__version__ = "0.1.0"

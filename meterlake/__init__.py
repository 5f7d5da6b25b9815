"""Bronze, Silver and Gold PySpark pipelines for taxi trips and auction price events."""

__version__ = "0.1.0"

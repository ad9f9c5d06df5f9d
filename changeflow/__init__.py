"""Change data capture (CDC) on Spark: capture, replicate, alert on and audit change streams."""

__version__ = "0.1.0"

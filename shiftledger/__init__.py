"""Exchange and validate employee and attendance data between two HR systems using Spark."""

__version__ = "0.1.0"

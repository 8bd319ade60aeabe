"""Command-line applications, runnable with ``spark-submit`` or ``python -m``."""

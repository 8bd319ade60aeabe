"""Runnable jobs: each reads the monitoring tables under a folder and returns its result."""

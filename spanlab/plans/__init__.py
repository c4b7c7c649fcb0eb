"""End-to-end batch jobs, run with ``python -m spanlab``."""

"""The data jobs, composed from sources, operators and functions."""

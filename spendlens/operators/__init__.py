"""Reusable DataFrame operators: de-duplication, interval joins, trailing windows,
concentration statistics, ranking and data checks."""

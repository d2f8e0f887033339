"""Structured Streaming jobs.

Each job consists of a class that consumes a live source, and a function that replays stored
tables through that class and returns its output.
"""

"""Naive Python reference implementations of queries that SQL cannot express. They share no code with the library."""

"""Queries and jobs: each takes a session and an input folder."""

"""Structured Streaming jobs that keep ratings, word counts and cluster statistics current."""

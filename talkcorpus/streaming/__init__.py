"""Structured Streaming jobs that keep result tables current as recogniser
output arrives."""

"""Structured Streaming jobs: the restartable daily refresh and running dashboard counts."""

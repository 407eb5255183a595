"""Structured Streaming jobs for scoring, monitoring and incrementally refitting a linear model.

Each job stores its checkpoint and output in its own directory. Restarting a job with the same
directory resumes from the checkpoint without losing or duplicating rows.
"""

"""Structured Streaming versions of the incremental jobs.

Every stream keeps its progress in a checkpoint folder and publishes through
versioned commits, so a stopped stream restarts where it left off and a
re-run micro-batch cannot apply twice.
"""

"""Batch jobs that wire sources and operators together."""

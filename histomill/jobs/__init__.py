"""Schedulable jobs that compose operators, write outputs and log their results."""

"""Whole jobs as plans over a data folder: each function takes a session and
the folder holding the topic tables and returns the job's result."""

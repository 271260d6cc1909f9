"""Named queries: each takes a session and a folder of study tables and returns a DataFrame.

Queries use the study's default options and write any output to a new folder in the shared
scratch space. To set options and output paths, call the jobs directly or use the command line.
"""

"""Readers and writers.

Writers that overwrite existing output take a folder and the name of the output within it. Only the
named output is overwritten, never the folder that the caller passed.
"""

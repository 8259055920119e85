"""Planned changes to the purchasing tables, each defining its row selection, edits and validation checks.

Plans are declarative and built from DataFrames. `closeout.jobs.runner.run` executes one against a store.
"""

"""Batch jobs that take DataFrames and output locations, run the plans and write the results.

`queries` runs each job on a data folder and returns its main result.
"""

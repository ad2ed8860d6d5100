"""Row-by-row reference implementations of each job in plain Python.

Every function takes the input tables as lists of dicts and returns the expected rows as dicts.
"""

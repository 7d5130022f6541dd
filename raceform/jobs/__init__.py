"""Job entry points. Each reads its tables, runs a plan, writes any outputs and returns a DataFrame.

Every job takes a session and an input directory; most also take an output directory. See
``Warehouse``.
"""

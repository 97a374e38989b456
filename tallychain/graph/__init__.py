"""Graph algorithms on edge DataFrames with ``src`` and ``dst`` columns.

Every iteration is checkpointed to scratch storage, which truncates lineage and limits recomputation
after an executor failure to one step. Joins use :mod:`tallychain.operators.joins` to handle skew, so
a hub with a third of all edges is spread across many tasks. Long paths take a logarithmic number of
iterations rather than one per edge.
"""

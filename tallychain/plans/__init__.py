"""Analyses implemented as transformations of typed DataFrames.

Parameters are named after the views of :class:`tallychain.Ledger` that they expect:

``transactions``, ``blocks``, ``contracts``, ``scams``
    valid export records, including duplicates;
``transfers``
    one row per transaction hash that moves value between two different addresses;
``catalog``
    one row per contract, parsed with support for quoted fields;
``fetches``
    the scam tracker's records.

Addresses and all other strings are compared by exact match. Months and days are in UTC.
"""

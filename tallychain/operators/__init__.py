"""DataFrame operators that give exact results and keep partitions balanced under key skew.

They contain no ledger-specific logic; the plans combine them with ordinary DataFrame code.
"""

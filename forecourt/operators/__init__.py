"""Operators that Spark does not provide, built from its joins, aggregations and windows.

They are domain-agnostic and designed so that task memory does not grow with key skew.
"""

"""The data model: staging models, the price fact, the station dimension and their histories.

Models are plain functions that take DataFrames and return a DataFrame. Persistence is handled by
:mod:`forecourt.plans`.
"""

"""Models of station diesel pricing, trained with Spark.

Throughout this package, ``prices`` is a DataFrame from ``models.prices.diesel_prices``.
"""

"""Expense analytics on Spark.

Yearly expense reports land as files; this package loads them into raw
(bronze) tables with lineage, cleans them into typed expense rows (silver) and
publishes spend by category, vendor, month and year with each year's
top-spending category (gold). Every step is a DataFrame transformation over
Spark's built-in functions.
"""

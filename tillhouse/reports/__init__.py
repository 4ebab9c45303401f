"""Sales reports: totals, trends, products, prices and estimates.

Unless a report states otherwise, duplicates and returns are included, strings are compared
exactly, and nulls and empty strings each form their own group.
"""

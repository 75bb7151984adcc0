"""Reports on spend, suppliers, products, customers, orders and stock.

Reports that take a ``StarSchema`` run on either a stored warehouse or the source tables directly. Plain window
functions are used only where the calendar bounds the partition size, such as a category's quarters; all other ordered
calculations use :mod:`spendmart.operators.ordered`.
"""

"""Generic DataFrame operators with no lending-specific logic.

All operators are designed for skewed data, where one key may hold a large share of the rows.
Conditions are Spark SQL expressions. Column names that start with an underscore are reserved for
the operators' internal use.
"""

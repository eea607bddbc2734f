"""Generic DataFrame operators, independent of the warehouse schema.

All are designed for skewed inputs, where one key may account for a large share of the rows.
"""

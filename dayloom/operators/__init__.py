"""Source-agnostic DataFrame operators.

All operators are designed for skewed data, where one key, usually a subject, may account for a
third of the rows. Operators that require small groups say so in their docstrings.
"""

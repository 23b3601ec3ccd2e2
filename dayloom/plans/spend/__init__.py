"""Spending: sheet exports and workbooks, the transactions table, its audits and reports."""

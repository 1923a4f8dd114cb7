"""Generic DataFrame operators: filters, joins, windows, aggregates, statistics and checks.

None of them knows the trip schema; table and column names are parameters.
"""

"""Predefined queries over an extract directory, each a function of ``(spark, data_dir)``.

A plan composes readers, operators and jobs using the retail chain's default parameters. Plans
run jobs in a new scratch directory, so they never modify the extract or a live state store.
Each ``*_sql`` module defines the expected results of the matching plan module in DuckDB SQL.
"""

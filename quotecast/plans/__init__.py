"""Whole jobs over a folder of tables.

Each job takes ``(spark, data_dir)`` and returns its result as a DataFrame;
jobs that write (topics, CSV sinks, tables) do so under a fresh folder of the
session's shared work root and return what they wrote, read back.
"""

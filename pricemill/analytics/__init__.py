"""Market analytics over bars and adjusted prices.

A symbol has at most one bar per day, so per-symbol window partitions and DataFrames with one row per
date are bounded in size by the number of calendar days.
"""

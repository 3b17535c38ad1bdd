"""Prepare language model training data from web pages and documents.

Each operator is a function of DataFrames that reads only the columns it references, so extra columns do not affect
it. ``queries`` applies the operators to the tables in a data directory. Nothing else in furrow imports this package.
"""

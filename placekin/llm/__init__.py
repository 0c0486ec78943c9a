"""Text preprocessing for language model training: filtering, deduplication, formatting and search.

Operators take DataFrames and select only the columns they need, so extra columns never cause name
collisions. Id columns must be unique; rows with a null id are ignored.
"""

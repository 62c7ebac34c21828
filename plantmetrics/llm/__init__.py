"""Preparing text and embeddings for model training: extraction, filtering, de-duplication, mixing and sharding.

Each module holds one operator as plain functions of DataFrames; ``jobs`` has one
function per named query that applies an operator to the tables of a folder.
"""

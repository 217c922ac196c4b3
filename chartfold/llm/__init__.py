"""Operators that turn a raw text corpus into training data.

Each module holds one operator over DataFrames; ``jobs`` applies them to a
folder of tables. Texts are always processed whole.
"""

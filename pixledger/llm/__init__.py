"""Operators that prepare a text corpus for training a language model.

Each operator takes a DataFrame and the names of its input columns. Other columns never affect it, regardless of their
names. When input columns are preserved, an output column overwrites any input column of the same name.
Nothing else in the library imports this package.
"""

"""Text corpus preprocessing for language model training.

`jobs` applies each operator to the tables in a data directory. Nothing else in the library depends
on this package.
"""

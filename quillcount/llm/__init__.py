"""Training-data preparation: deduplication, classifiers, mixing, tokenizing and formatting.

Each module holds one operator, which works on any DataFrame of texts or
vectors, and the report query that applies it to a folder of tables. Nothing
outside this subpackage imports it.
"""

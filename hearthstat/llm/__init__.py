"""Text corpus preparation for language model training: extract, filter, deduplicate, tokenize.

Nothing else in the library depends on this package.
"""

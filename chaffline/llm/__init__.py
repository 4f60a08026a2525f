"""Text preparation for language-model training: filtering, deduplication, tokenization and search.

Nothing else in the library imports this package. Its operators read only their documented columns
and pass the others through. An output column overwrites an input column of the same name.
"""

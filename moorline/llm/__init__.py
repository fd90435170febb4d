"""Text preprocessing for language-model training: cleaning, scoring, mixing, packing and search.

The operators take a DataFrame with the columns ``doc_id`` (an integer) and ``text``.
Nothing else in the library depends on this package.
"""

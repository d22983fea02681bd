"""Training-data preparation: de-duplication, extraction, filtering, mixing and packing of text corpora.

Nothing else in the library imports this subpackage.
"""

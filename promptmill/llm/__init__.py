"""Training data preparation: cleaning, deduplicating, scanning, tokenizing and packing a corpus.

Annotation operators preserve the input rows and columns, overwriting any column with the same name as an
output column. Null text is treated as empty. ``jobs`` applies each operator to its input table. Nothing else in
the library depends on this package.
"""

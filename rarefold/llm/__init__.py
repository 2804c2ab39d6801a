"""Text corpus preprocessing for language model training.

Includes filters (`toxicity`, `quality`, `url_filters`), scans (`licenses`, `secret_scan`), overlap
removal (`jaccard_join`, `decontamination`) and output (`chat`, `packing`, `token_store`). Nothing
else in the library depends on this package.
"""

"""Readers, cleaners, graph builders, the R-MAT generator and the embedding sink."""

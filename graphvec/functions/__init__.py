"""Column-level helpers shared by the operators."""

from graphvec.functions.random import uniform
from graphvec.functions.vectors import (
    is_valid_vector,
    zeros,
    cosine,
    dot,
    norm,
)

__all__ = ["uniform", "is_valid_vector", "zeros", "cosine", "dot", "norm"]

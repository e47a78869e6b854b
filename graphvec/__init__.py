"""graphvec: hierarchical node2vec graph embeddings as Spark DataFrame jobs.

The library turns an edge table into one fixed-width vector per vertex.  It
splits the graph recursively into seeded regions and the border graphs between
them, samples second-order (node2vec) random walks inside each region, trains
one skip-gram model per region and concatenates the per-level blocks.  Every
stage is a plain function from DataFrames to DataFrames, so each can also be
used on its own.

Subpackages:

* ``sources``   -- table readers, edge-log cleaning, text edge lists, graph
                   builders and the R-MAT generator, and the embedding sink.
* ``functions`` -- column-level helpers: seeded uniform draws, vector checks.
* ``operators`` -- graph structure, partitioning, walks, embedding, merging,
                   audits and similarity search.
* ``plans``     -- end-to-end jobs composed from the operators.
* ``streaming`` -- Structured Streaming jobs over the edge log.
"""

__version__ = "0.1.0"

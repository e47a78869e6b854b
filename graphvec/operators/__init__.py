"""DataFrame operators of the embedding pipeline and its audits."""

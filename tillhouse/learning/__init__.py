"""ML models: matrix factorization, item embeddings, segmentation, reranking and item cold start."""

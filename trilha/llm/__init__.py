"""Operators for preparing language-model training data: cleaning, deduplication,
scoring, tokenizing, packing, sharding and archive exchange, each as Spark jobs."""

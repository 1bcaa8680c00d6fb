"""Preparing text corpora and embeddings for training language models.

Each module holds one operation that works on any DataFrame with the named
columns; `rxspark.llm.jobs` applies them to the tables `documents`,
`embeddings` and `pages`. Work that passes through Python runs in Arrow batches
inside tasks; Spark partitions, shuffles and joins the rows.
"""

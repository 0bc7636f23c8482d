"""LLM training data preparation: archives, filtering, deduplication, tokenization, sharding and search.

The rest of the library does not depend on this package. The built-in jobs are in :mod:`corpuslake.llm.jobs`.
"""

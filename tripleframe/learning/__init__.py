"""Graph completion models: class prediction, link prediction, entity resolution and embeddings.

All randomness is derived from hashes of the data, so reruns and task retries are deterministic.
"""

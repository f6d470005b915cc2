"""Text preprocessing for language model training: filter, deduplicate, tokenize and shard.

Each module implements one DataFrame operator, and `queries` applies them to a data directory. The
rest of the library does not depend on this package.
"""

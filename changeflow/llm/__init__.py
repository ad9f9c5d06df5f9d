"""Text corpus preparation for LLM training: extraction, filtering, deduplication and packing.

Operators read ``doc_id`` (an integer) and ``text`` unless documented otherwise. Extra columns may
have any name: reports ignore them, and filters pass them through unchanged. Nothing else in the
library depends on this package.
"""

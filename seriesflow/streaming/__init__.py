"""Streaming jobs. Each returns its running query and resumes from its checkpoint inside the store.

Revisions and duplicates can arrive any number of months late and must still be handled. No watermark could
safely expire that state, so it is kept in the store's tables rather than on the executors. Writes are keyed and
compare source timestamps, so results are unaffected by arrival order or micro-batch replays.
"""

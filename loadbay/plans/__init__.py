"""Query plan helpers for joining, ordering and materializing data safely at scale."""

"""User behaviour analytics: trending items, visitor counts, rankings and event log maintenance."""

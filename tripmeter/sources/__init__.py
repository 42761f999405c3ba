"""Readers for the trip files, the raw CSV feed, pointer files, run logs and stored tables."""

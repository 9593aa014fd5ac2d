"""Reports over the canonical request log and its lookup tables."""

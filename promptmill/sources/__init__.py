"""Input tables, shared storage and job output tables."""

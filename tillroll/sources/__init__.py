"""Source schemas, source readers and job output tables."""

"""Topic landing with exactly-once progress, and continuously maintained reports."""

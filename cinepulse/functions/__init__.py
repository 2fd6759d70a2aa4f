"""Column-level building blocks: time parsing, JSON decoding and score parts."""

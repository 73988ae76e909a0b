"""Input tables, parsers for raw responses and pages, and output tables."""

"""Near-duplicate detection using a Jaccard similarity self-join on word n-grams."""

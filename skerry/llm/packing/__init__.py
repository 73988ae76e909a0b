"""Split tokenized documents into pieces and pack them into training sequences."""

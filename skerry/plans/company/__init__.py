"""Company facts from stored web pages."""

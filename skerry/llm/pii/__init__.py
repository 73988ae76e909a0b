"""PII detection using validated regex patterns, plus a conditional random field (CRF) for cases they miss."""

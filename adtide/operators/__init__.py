"""DataFrame-to-DataFrame operators over landed and curated tables."""

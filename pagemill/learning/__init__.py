"""Models trained on the crawl itself to compensate for missing or incorrect headers."""

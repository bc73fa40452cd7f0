"""Reports on a crawl's archives, extraction results, hosts and links.

A load can produce duplicate rows, so most reports count each capture once. They project only the
values they need before deduplicating, so that bodies are never shuffled.
"""

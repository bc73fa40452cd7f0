"""Readers for web archives, page files written by the jobs, and crawl dataset tables."""

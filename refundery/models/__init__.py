"""Models for crawl planning and claim review."""

"""Reports on claims and taxpayers."""

"""Table storage backends: versioned files, Delta tables, databases and scratch space."""

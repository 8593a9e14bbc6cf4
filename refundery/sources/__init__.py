"""Data sources: input tables, id lists, landed files and the remote service."""

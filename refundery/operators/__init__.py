"""Generic DataFrame operators with no claim-specific logic."""

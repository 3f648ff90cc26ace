"""Generic DataFrame operators with no loan-specific logic."""

"""Lending features derived from applications, credit history and application forms."""

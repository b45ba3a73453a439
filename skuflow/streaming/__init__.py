"""Continuous versions of the import and the unlisted-stock audit."""

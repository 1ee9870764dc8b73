"""The region hierarchy and its boundaries."""

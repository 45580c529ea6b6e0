"""Writers of exactly named text files."""

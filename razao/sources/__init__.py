"""Readers of ledger files: folders, binary listings and rescans."""

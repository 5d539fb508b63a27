"""Parse, enrich and audit raw region descriptors to build a clean region table."""

"""Column expressions for cleaning values and parsing CSV, HTML and region descriptors."""

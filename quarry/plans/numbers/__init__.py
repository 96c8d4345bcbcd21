"""Jobs over plain numeric text files (``value_lines``): validation,
parsing, extremes, top-n, global numbering and sorting."""

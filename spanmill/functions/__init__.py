"""Column expressions for spans, attributes, time, histograms and series."""

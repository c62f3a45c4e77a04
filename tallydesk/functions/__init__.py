"""Column expressions shared by the reports: scope, decoding, rounding and weighting."""

"""Reusable DataFrame operators: joins with checked broadcasts, skew-safe windows, filters, sketches, sampling, graph rounds."""

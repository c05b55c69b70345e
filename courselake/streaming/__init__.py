"""Structured Streaming jobs whose stored results match those of a batch run.

No job uses a watermark, so late rows are always processed and duplicates are detected however
long after the original they arrive. Each job requires a dedicated warehouse.
"""

"""Approximate aggregations over the result sheets using fixed-size sketches."""

"""Low-cost approximate queries with known error bounds, using sketches and sampling."""

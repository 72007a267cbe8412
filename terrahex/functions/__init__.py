"""Column-level helpers: hexagonal cells, geodesy, parameter vocabularies, time parsing."""

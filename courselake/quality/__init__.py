"""Data quality analyses of rejected rows, rejection reasons and issues left after cleaning."""

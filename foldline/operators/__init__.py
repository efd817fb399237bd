"""DataFrame operators. They take column names as arguments and assume nothing about row order or skew."""

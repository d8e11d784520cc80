"""DataFrame -> DataFrame operators. None of them performs I/O."""

"""DataFrame -> DataFrame transformations. None of them performs I/O."""

"""DataFrame operators that Spark lacks, or whose built-in equivalents send all rows of a hot key to one task."""

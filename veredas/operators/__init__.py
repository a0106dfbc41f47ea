"""Generic DataFrame operators, independent of the school domain."""

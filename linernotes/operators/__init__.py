"""Generic DataFrame operators, independent of the catalogue schema."""

"""Generic DataFrame -> DataFrame operators.  Column names and rules are parameters."""

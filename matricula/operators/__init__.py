"""Generic DataFrame operators, parameterised by column name, with no student-specific logic."""

"""Generic DataFrame operators. They take column names and do not depend on any specific table."""

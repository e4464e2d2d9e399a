"""Generic DataFrame -> DataFrame operators used by the hospital plans."""

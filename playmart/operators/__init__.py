"""Generic DataFrame operators that take column names and contain no game-specific logic."""

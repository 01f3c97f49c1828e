"""Generic DataFrame operators with no game-specific logic."""

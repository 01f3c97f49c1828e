"""Gameplay analytics: heroes, items, matches and players."""

"""Lazy, read-only DataFrame plans for student labels and features."""

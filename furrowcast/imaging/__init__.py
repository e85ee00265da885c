"""Helpers that work on one picture at a time, inside the tasks of `operators.photos`."""

"""Shared test utilities: synthetic catalogues, reference implementations and assertion helpers."""

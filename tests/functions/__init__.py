"""Tests for :mod:`forecourt.functions`."""

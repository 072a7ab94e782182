"""Tests for :mod:`forecourt.models`."""

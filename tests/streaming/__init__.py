"""Tests for :mod:`forecourt.streaming`."""

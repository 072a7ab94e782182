"""Spatial analysis of stations: competitors, local markets and shared sites."""

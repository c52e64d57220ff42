"""Utilisation reports for trucks, depots and drivers."""

"""Readers for landed data and fetchers for the remote catalogue service."""

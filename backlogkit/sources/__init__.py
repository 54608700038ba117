"""Readers for landed feed lines, landed feed responses and configuration tables."""

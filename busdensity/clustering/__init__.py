"""Distributed clustering of catalogue stops.

All methods work on the distinct usable coordinates of the catalogue, each
weighted by how many catalogue rows sit there, so repeated stops count as
often as they occur and always share a label.  Labels are mapped back to every
catalogue row at the end; rows without usable coordinates get null.
"""

"""Analytical reports. Each reads the stored marts if given a warehouse directory, and the raw sources otherwise.

Reports aggregate tickets to counts first, then add shares, ranks and rows for empty groups.
"""

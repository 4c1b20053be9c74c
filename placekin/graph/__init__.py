"""Algorithms on the similarity graphs, with one graph per indicator and locale class.

Graph sizes are heavily skewed: most are small and a few are huge. Each algorithm therefore splits them
by size first. Graphs that fit in a single task are solved locally in one step; the rest use iterative
joins, with intermediate state materialized in scratch tables.
"""

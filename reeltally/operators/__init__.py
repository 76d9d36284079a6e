"""General-purpose DataFrame operators designed to handle key skew.

Two kinds of group appear throughout the library. A *series* (the snapshots of one channel or video) has at most
one row per day, so it is bounded and safe to use as a window partition. Any other group (a channel's videos, a day's
facts, a row's duplicates, a word's occurrences) is unbounded and is either pre-aggregated before a shuffle or split.
"""

"""Generic DataFrame operators with no segment- or well-specific logic.

All operators assume heavy data skew: a single key may account for a third of the rows.
"""

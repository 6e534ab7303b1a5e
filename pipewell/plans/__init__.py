"""Cleaning rules and analyses, implemented as DataFrame transformations.

Plans do not publish output. A plan that reads an input several times stages only the columns it needs.
"""

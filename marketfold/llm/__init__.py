"""Preparation of training text: filters, de-duplication, extraction, search, mixing and packing.

Each module holds one operator (``DataFrame -> DataFrame`` with its own parameters) and, at its
end, the function that applies it to the tables of a corpus folder. No other package imports this.
"""

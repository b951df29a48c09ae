"""DataFrame-in, DataFrame-out report operators.

Operators take the canonical trip table (see :mod:`taxilens.sources.trips`)
and, where needed, the zone lookup or weather series, and return a lazy
``DataFrame``. They never collect, print or write.
"""

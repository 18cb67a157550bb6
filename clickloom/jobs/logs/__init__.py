"""Raw text log parsers that tolerate malformed lines, and the reports built on their output.

Every parser reads the ``line`` column and passes other columns through.
"""

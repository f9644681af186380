"""Text corpus preparation: language, quality, personal data, near copies, mixing, archives, token files.

Every operator takes DataFrames and returns DataFrames; ``queries`` holds the jobs that read their tables
from a data folder. The rest of the library does not depend on this subpackage.
"""

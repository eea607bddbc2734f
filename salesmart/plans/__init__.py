"""DataFrame transformations that define each table and report.

Plans never write to the warehouse, and most are lazy. Plans that number rows, iterate or need the
size of an intermediate result run that step eagerly and materialize it in the scratch directory.
"""

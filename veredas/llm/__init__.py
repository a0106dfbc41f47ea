"""Jobs that prepare text for training language models.

Every module holds one job: an operator with a general interface, and the query that applies it
to a whole table under a source folder. The rest of the library does not depend on this package.
"""

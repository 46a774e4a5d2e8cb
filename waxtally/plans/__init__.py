"""The marketplace's queries and batch jobs, one package for each subject.

A query is a function of a session and a data folder. Where SQL can state its result, a `.sql` file of the
same name lies beside it, and the tests hold the two against each other.
"""

"""Named jobs. Each takes a SparkSession and the folder holding the tables.

A job reads the tables it needs from that folder, builds one logical plan
from the operators and returns the result DataFrame; jobs that also write
(reports, landed tables) write under the session's work root and return what
they wrote.
"""

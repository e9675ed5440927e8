"""Jobs: each takes a session and a folder of input tables and returns a DataFrame.

Jobs that have to store something (a landing zone, a warehouse load, an
average table) write under the session's shared folder and return what they
read back.
"""

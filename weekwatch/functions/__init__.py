"""Column expressions shared by the readers and operators.

Column arguments are column names or arbitrary SQL expressions. Each expression is built from a single SQL
string, which takes one JVM call where a chain of Column operators would take hundreds.
"""

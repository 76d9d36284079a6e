"""Jobs and reports, organized by stage: extraction, loading, marts, dashboard, inspection, analytics and models.

Each module has two layers. Core functions take DataFrames and stores. *Queries* take `(spark, folder)`,
read their tables from that folder and return a DataFrame. Queries never write to the folder: a query that wraps
a write job runs it in a `Sandbox` and returns the resulting data.

Queries that can be expressed in plain SQL have a reference implementation in the `.sql` file of the same name.
"""

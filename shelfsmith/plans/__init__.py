"""Plans that compose operators and warehouse tables into pipelines.

A plan exposes its stages as cached properties, so accessing one builds only that stage and its dependencies.
A stage with several consumers is materialized once. To override a stage for everything downstream, assign a
DataFrame to it before its first use; the jobs do this with the tables they have written.
"""

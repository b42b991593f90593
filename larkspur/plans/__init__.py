"""The booking models: raw tables from the landed feeds, staging views, marts,
reports and the jobs that store them.  Functions named ``build_*`` take a session and
the landing folder holding the feeds and return the query's DataFrame."""

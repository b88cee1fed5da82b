"""salesmart: cleaning, insert-only loading and exact reporting of retail order lines on Spark.

Start with `salesmart.jobs` (each query as a function of a session and a
folder of tables), `salesmart.plans.ingest` (the file-by-file load) and
`salesmart.operators.reports` (the reports over the stored table).
"""

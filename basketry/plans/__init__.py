"""Ready-made jobs.  Each public function takes ``(spark, data_dir)``, reads
the tables it needs from ``data_dir`` and returns its result as a DataFrame.
Jobs that also write files take an optional ``output_dir``; without one they
write to a fresh folder under the session's shared scratch location."""

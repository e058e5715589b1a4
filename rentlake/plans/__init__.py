"""Jobs: each reads the raw tables (or lake layers), composes operators and
returns one DataFrame. Jobs that write take the lake root as an argument;
the ``(spark, source_dir)`` entry points write into a fresh directory under
the shared checkpoint root and return what they read back."""

"""Column expressions.  All run inside the JVM (whole-stage codegen), except the
Unicode normalisation in ``text.canonical_category``, which Spark lacks."""

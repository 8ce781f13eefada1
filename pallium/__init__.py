"""Policy-driven masking of related tables on Spark.

Given a per-column policy and a list of foreign keys, each column is kept,
omitted, nulled, defaulted, randomized, pseudonymized or shuffled, with keyed
replacements that stay consistent across tables so masked data still joins.
"""

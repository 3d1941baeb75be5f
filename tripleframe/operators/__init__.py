"""DataFrame operators over a statement table: reshape, profile, validate, traverse and infer."""

"""Column expressions and Arrow-batched helpers used inside the operators."""

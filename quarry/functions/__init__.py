"""Column expressions shared by the operators: tokenizing, number checks, hashing, vectors."""

"""Column expressions shared by the operators: code tests, NULL rules, labels."""

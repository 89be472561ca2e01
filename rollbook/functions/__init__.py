"""Column expressions shared by the operators: cleaning, matching, dates, labels."""

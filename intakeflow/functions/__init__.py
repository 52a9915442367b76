"""Column expressions shared by the operators: text cleaning, masking, JSON and durations."""

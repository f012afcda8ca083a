"""Column expressions shared by the jobs: text cleaning, lenient JSON access, join keys, numbers and times."""

"""Column expressions shared by the jobs: tokenizers and profile tag rules."""

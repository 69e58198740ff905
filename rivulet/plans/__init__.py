"""The jobs, one module per input: each function takes a session and a folder of tables or paths."""

"""Column expressions for racing metrics and lenient parsing of exported text."""

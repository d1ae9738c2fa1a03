"""Card-merchant network analysis."""

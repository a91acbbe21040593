"""Plans: whole jobs composed from the operators, reading tables or landed files."""

"""Column builders shared by the operators: literals, ratios, hash draws, SQL text cleaning."""

"""Statistical models built on the marts: alternative channel attribution, conversion maturity, and scoring."""

"""Reports over the published tables: inventory, sales, market, history, demand, sketches."""

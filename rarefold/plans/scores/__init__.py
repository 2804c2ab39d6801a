"""Model comparison and review decisions based on backtest scores."""

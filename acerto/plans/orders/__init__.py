"""Order-level jobs: balances, status history and the statements derived from them."""
